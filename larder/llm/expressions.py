"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the text operators understand it: blank, tab, line feed,
# vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD_SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a higher-order function an outer expression would otherwise be
    evaluated again for every element; a lambda variable holds its result.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_of(text: Column) -> Column:
    """The runs of characters between white space, in order (empty for null)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_SPACE), "")


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text.cast("binary"), 256)
