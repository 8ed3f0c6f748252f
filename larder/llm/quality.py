"""Heuristic quality rules for documents, as one Spark projection.

A table of thresholds on word lengths, symbols, stop words and repeated lines
is compiled into column expressions; no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import NOT_SPACE, SPACES, bind, words_of

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple(
    """
    the of and to a in is that it for was on with as by be this are at from
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que pour est dans qui par sur pas au avec
    el y los se las del por con no una su para al es lo
    """.split()
)
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limit:
    """A document passes while ``measure`` lies between ``low`` and ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None


# Texts in other languages or without function words (code, tables) fail the
# stop-word rule; drop that entry for a corpus that should keep them.
LIMITS = (
    Limit("mean_word_length", low=2, high=12),
    Limit("symbols_per_word", high=0.1),
    Limit("stop_word_share", low=0.05),
    Limit("repeated_line_share", high=0.5),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in ``words``."""
    windows = bind(
        words,
        lambda all_words: F.transform(
            F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(all_words, i + 1), F.get(all_words, i + 2)),
        ),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(
            ordered,
            lambda s: F.transform(
                F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
                lambda x: x["i"],
            ),
        )
        # Each window start covers three words, or those up to the next start.
        return bind(
            F.array_sort(repeated),
            lambda starts: F.aggregate(
                F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    return bind(
        windows,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            covered(hashes)
        ),
    )


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: column ``row`` holds the document, the others its measures.

    Counts are longs: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word; those
    equal to an earlier one), ``n_repeat_words`` (words in 3-word windows found
    twice or more), ``n_stop_words``.  A null text has none of anything.
    """
    body, words, lines = F.col("body"), F.col("words"), F.col("lines")
    return (
        documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
        .select(
            "row",
            "body",
            words_of(body).alias("words"),
            F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        )
        .select(
            "row",
            F.size(words).cast("long").alias("n_words"),
            F.length(_without(body, SPACES)).cast("long").alias("word_chars"),
            (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )
    )


def _passes(limits: tuple[Limit, ...]) -> Column:
    """The threshold table as one boolean expression over the measures."""
    ratios = {
        "mean_word_length": F.col("word_chars") / F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "stop_word_share": F.col("n_stop_words") / F.col("n_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.col("n_lines"),
    }
    verdict = F.lit(True)
    for limit in limits:
        if limit.low is not None:
            verdict &= ratios[limit.measure] >= limit.low
        if limit.high is not None:
            verdict &= ratios[limit.measure] <= limit.high
    return verdict


def judge_quality(
    documents: DataFrame, text: str = "text", limits: tuple[Limit, ...] = LIMITS, min_words: int = 50
) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them
    in repeated 3-word windows.  ``kept``: not that, and within all ``limits``.
    Null and empty texts fail.  Column ``row`` holds the whole input row, so
    input columns of any name are safe.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Without words every ratio would divide by zero; such a document has failed already.
    return measure(documents, text).select(
        "*", failed.alias("base_failed"), F.when(failed, False).otherwise(_passes(limits)).alias("kept")
    )


def keep_good(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass all quality rules, with their own columns."""
    judged = judge_quality(documents, text)
    # A filter would be moved below the measures and compute them again for itself.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")
