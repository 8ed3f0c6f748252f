"""String expressions used by the cleaners and quality checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Prefix that replaces all but the last two characters of a personal tax id.
TAX_ID_MASK_PREFIX = "***.***.***-"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: ColumnOrName) -> Column:
    """Code value with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


def title_words(c: ColumnOrName) -> Column:
    """Trimmed text where every word between white space is capitalised.

    The first letter of each word is upper-cased and the rest lower-cased,
    accented letters included; inner spacing is kept as it is.
    """
    pieces = F.regexp_extract_all(F.trim(_col(c)), F.lit(r"\S+|\s+"), F.lit(0))
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")


def mask_tax_id(c: ColumnOrName, keep: int = 2, prefix: str = TAX_ID_MASK_PREFIX) -> Column:
    """Mask a tax id, keeping only its last ``keep`` characters; null stays null."""
    return F.concat(F.lit(prefix), F.right(_col(c), F.lit(keep)))


def contains_any(c: ColumnOrName, words: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of ``words`` (also lower-cased)."""
    lowered = F.lower(_col(c))
    terms = F.array(*[F.lit(w.lower()) for w in words])
    return F.exists(terms, lambda w: F.contains(lowered, w))
