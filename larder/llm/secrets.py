"""Secrets in text: known credential shapes, and strings that look random.

Known shapes are regular expressions.  Unknown secrets show by their
randomness: each long unbroken string is assigned the encoding its characters
suggest, and a battery of tests asks whether it reads like a uniform draw from
that alphabet.  Everything is DataFrame expressions; positions are code points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import bind


@dataclass(frozen=True)
class Shape:
    """A kind of secret: its pattern and the length a group of the match must have."""

    kind: str
    pattern: str
    group: int
    min_length: int


SHAPES = (
    Shape(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    # A greedy run that is too short holds no longer one, so the length can stand in the pattern.
    Shape("access", r"AKIA[A-Z0-9]{16,}+", 0, 20),
    Shape("hex", r"[0-9a-f]{24,}+", 0, 24),
)


@dataclass(frozen=True)
class Encoding:
    """An alphabet in value order, the pattern of strings written in it, and how uneven
    ordinary text is in it: the sum of squared symbol shares times the alphabet's size."""

    name: str
    alphabet: str
    pattern: str
    unevenness: float


_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# The first that fits is taken.  Words and identifiers spend most of their
# letters on a few symbols, at a share of about 0.065 for two equal letters.
ENCODINGS = (
    Encoding("hexadecimal", _DIGITS + "abcdef", "^[0-9a-f]+$|^[0-9A-F]+$", 2.0),
    Encoding("base32", _UPPER + "234567", "^[A-Z2-7]+$", 2.1),
    Encoding("base36", _DIGITS + _LOWER, "^[0-9a-z]+$|^[0-9A-Z]+$", 2.3),
    Encoding("base64", _UPPER + _LOWER + _DIGITS + "+/", "^[A-Za-z0-9+/_-]+$", 3.8),
)
# Strings worth testing: long, unbroken, with letters and digits mixed.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
# Share of false findings allowed among a document's random strings, and the
# level at which a randomness test rejects a string.
FALSE_DISCOVERIES = 0.01
REJECT_AT = 2.6


# Arrays are searched and extended in blocks of this many items: each step then copies or reads
# one block, not the whole array, which keeps texts with thousands of matches fast.
BLOCK = 64


def _blocks(items: Column) -> Column:
    """``items`` as an array of slices; an empty array is one empty slice."""
    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All non-overlapping matches from the left: array of (start, end, length of ``group``, value).

    The text between matches and the matches themselves add up to the
    positions; a text without a match is scanned once.
    """

    def located(gaps: Column, found: Column, groups: Column) -> Column:
        step = F.transform(
            found,
            lambda value, i: F.struct(
                F.length(F.get(gaps, i)).alias("gap"), value.alias("value"), F.length(F.get(groups, i)).alias("size")
            ),
        )
        start = F.struct(
            F.lit(0).alias("at"),
            F.array().cast("array<struct<start:int,end:int,size:int,value:string>>").alias("spans"),
        )

        def advance(state: Column, item: Column) -> Column:
            begin = state["at"] + item["gap"]
            end = begin + F.length(item["value"])
            span = F.struct(
                begin.alias("start"), end.alias("end"), item["size"].alias("size"), item["value"].alias("value")
            )
            return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

        def moved(span: Column, by: Column) -> Column:
            return F.struct(
                (span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["size"], span["value"]
            )

        def joined(blocks: Column) -> Column:
            offsets = F.aggregate(
                blocks, F.array(F.lit(0)), lambda ends, block: F.array_append(ends, F.element_at(ends, -1) + block["at"])
            )
            return bind(
                offsets,
                lambda by: F.flatten(
                    F.transform(blocks, lambda block, i: F.transform(block["spans"], lambda s: moved(s, F.get(by, i))))
                ),
            )

        # Positions count from the start of each block first.
        return bind(
            bind(step, lambda s: F.transform(_blocks(s), lambda block: F.aggregate(block, start, advance))), joined
        )

    empty = F.array().cast("array<struct<start:int,end:int,size:int,value:string>>")
    regex = F.lit(pattern)
    return bind(
        F.split(text, pattern, -1),
        lambda gaps: F.when(F.size(gaps) < 2, empty).otherwise(
            bind(
                F.regexp_extract_all(text, regex, F.lit(0)),
                lambda found: located(
                    gaps, found, found if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))
                ),
            )
        ),
    )


def _normal_below(z: Column) -> Column:
    """Probability that a standard normal lies below ``z`` (logistic form, error under 0.0002)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070565992 * z * z * z)))


def _encoded(value: Column) -> Column:
    """The encoding that ``value`` seems to be written in: its size, unevenness and the symbols' codes."""

    def read(encoding: Encoding) -> Column:
        size = len(encoding.alphabet)
        one_case = size <= 36
        symbols = F.lower(value) if one_case else F.translate(value, "-_", "+/")
        alphabet = F.lit(encoding.alphabet.lower() if one_case else encoding.alphabet)
        codes = F.transform(
            F.array_remove(F.split(symbols, ""), ""), lambda c: (F.position(c, alphabet) - 1).cast("double")
        )
        return F.struct(
            F.lit(float(size)).alias("size"), F.lit(encoding.unevenness).alias("unevenness"), codes.alias("codes")
        )

    chosen = F.when(value.rlike(ENCODINGS[0].pattern), read(ENCODINGS[0]))
    for encoding in ENCODINGS[1:-1]:
        chosen = chosen.when(value.rlike(encoding.pattern), read(encoding))
    return chosen.otherwise(read(ENCODINGS[-1]))


def _sums(encoded: Column) -> Column:
    """What the tests need of a string: squared symbol counts, high symbols, changes of half, lagged products."""
    codes, half = encoded["codes"], (encoded["size"] - 1) / 2

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda a, b: a + b)

    def times(code: Column) -> Column:
        return F.size(F.filter(codes, lambda other: other == code)).cast("double")

    def changes(code: Column, i: Column) -> Column:
        return F.when((i > 0) & ((code > half) != (F.get(codes, i - 1) > half)), 1.0).otherwise(0.0)

    def lagged(code: Column, i: Column) -> Column:
        return F.when(i > 0, (code - half) * (F.get(codes, i - 1) - half)).otherwise(0.0)

    return F.struct(
        encoded["size"].alias("size"),
        encoded["unevenness"].alias("unevenness"),
        F.size(codes).cast("double").alias("n"),
        total(F.transform(F.array_distinct(codes), lambda c: times(c) * times(c))).alias("squares"),
        F.size(F.filter(codes, lambda c: c > half)).cast("double").alias("high"),
        total(F.transform(codes, changes)).alias("changes"),
        total(F.transform(codes, lagged)).alias("lagged"),
    )


def _statistics(x: Column) -> Column:
    """Standardised statistics of the tests; each is near a standard normal for random strings."""
    n, free = x["n"], x["size"] - 1
    chi = x["squares"] * x["size"] / n - n
    # In ordinary text the chi-squared statistic grows with the length.
    extra = n * (x["unevenness"] - 1)
    expected = 2 * x["high"] * (n - x["high"]) / n
    return F.struct(
        ((chi - free) / F.sqrt(2 * free)).alias("uniformity"),
        ((chi - free - extra) / F.sqrt(2 * free + 4 * extra)).alias("against_text"),
        ((x["changes"] - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))).alias("runs"),
        (x["lagged"] / (F.sqrt(n - 1) * (x["size"] * x["size"] - 1) / 12)).alias("serial"),
    )


def _tests(value: Column) -> Column:
    """The test battery for one string: (p, random).

    ``p``: how likely ordinary text of this length would look at least as
    uniform; long strings can reach small values, short ones cannot.
    ``random``: neither the uniformity, runs nor serial-correlation test
    rejects a uniform draw from the inferred alphabet.
    """

    def verdict(z: Column) -> Column:
        passed = (
            (z["uniformity"] < REJECT_AT + 1) & (F.abs(z["runs"]) < REJECT_AT) & (F.abs(z["serial"]) < REJECT_AT)
        )
        return F.struct(
            _normal_below(F.greatest(z["against_text"], F.lit(-8.0))).alias("p"), passed.alias("random")
        )

    return bind(bind(bind(_encoded(value), _sums), _statistics), verdict)


def _apart(found: Column, known: Column) -> Column:
    """The spans in ``found`` that overlap none in ``known``."""

    def ranged(block: Column) -> Column:
        return F.struct(
            F.array_min(F.transform(block, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(block, lambda s: s["end"])).alias("end"),
            block.alias("spans"),
        )

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(blocks: Column) -> Column:
        return F.filter(
            found,
            lambda x: ~F.exists(
                blocks, lambda b: F.coalesce(overlap(x, b), F.lit(False)) & F.exists(b["spans"], lambda s: overlap(x, s))
            ),
        )

    return bind(F.transform(_blocks(known), ranged), free)


def random_strings(text: Column, known: Column) -> Column:
    """Strings outside the spans ``known`` that read as random, with false discoveries controlled per text.

    The candidates' p-values are ranked and those up to the last one below
    ``FALSE_DISCOVERIES * rank / number`` count (Benjamini-Hochberg), if the
    battery also calls them random.
    """

    def chosen(tested: Column) -> Column:
        def accepted(ps: Column) -> Column:
            passing = F.filter(ps, lambda p, i: p <= FALSE_DISCOVERIES * (i + 1) / F.size(ps))
            return bind(
                F.array_max(passing), lambda limit: F.filter(tested, lambda x: (x["t"]["p"] <= limit) & x["t"]["random"])
            )

        return bind(F.array_sort(F.transform(tested, lambda x: x["t"]["p"])), accepted)

    tested = F.transform(
        _apart(matches(text, CANDIDATE), known),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), _tests(m["value"]).alias("t")),
    )
    return bind(tested, chosen)


def _long_enough(found: Column, least: int) -> Column:
    return F.filter(found, lambda m: m["size"] >= least)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Column ``row`` (the input row) and ``secrets``: array of (start, kind number, kind, end).

    Ordered by start, then by kind in the order of ``SHAPES`` with ``random``
    last.  Matches of a shape are found from the left without overlaps, and
    those too short are dropped.  Strings that overlap a known shape are not
    tested for randomness.  Null and empty texts hold none.
    """

    def spans(found: Column, number: int, kind: str) -> Column:
        return F.transform(
            found,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(number).alias("number"),
                F.lit(kind).alias("kind"),
                m["end"].alias("end"),
            ),
        )

    body = F.col("body")
    shapes = F.concat(
        *(
            spans(_long_enough(matches(body, shape.pattern, shape.group), shape.min_length), number, shape.kind)
            for number, shape in enumerate(SHAPES)
        )
    )
    fresh = random_strings(body, F.col("shapes"))
    return (
        documents.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
        .select("row", "body", shapes.alias("shapes"))
        .select(
            "row", F.array_sort(F.concat(F.col("shapes"), spans(fresh, len(SHAPES), "random"))).alias("secrets")
        )
    )


def redact(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; other columns unchanged.

    Overlapping secrets are masked together.  Null texts stay null.
    """
    body = F.col(f"row.{text}")

    def masked(spans: Column, part: Column, begin: Column) -> Column:
        """``part``, the text from ``begin`` to the last end of ``spans``, with these masked."""

        def step(state: Column, span: Column) -> Column:
            # The state holds how far the text has been copied and the copied pieces.
            start = F.greatest(span["start"], state["at"])
            piece = F.concat(F.substring(part, state["at"] - begin + 1, start - state["at"]), F.lit(mask))
            overlaps = (span["start"] < state["at"]) & (state["at"] > 0)
            return F.struct(
                F.greatest(span["end"], state["at"]).alias("at"),
                F.when(overlaps, state["pieces"]).otherwise(F.array_append(state["pieces"], piece)).alias("pieces"),
            )

        none = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("pieces"))
        return F.aggregate(spans, none, step, lambda end: F.array_join(end["pieces"], ""))

    def rebuilt(blocks: Column) -> Column:
        # How far the text is copied before each block of spans, and after the last.
        reached = F.aggregate(
            blocks,
            F.array(F.lit(0)),
            lambda ends, block: F.array_append(
                ends, F.greatest(F.element_at(ends, -1), F.array_max(F.transform(block, lambda s: s["end"])))
            ),
        )

        def part(block: Column, begin: Column, end: Column) -> Column:
            return bind(F.substring(body, begin + 1, end - begin), lambda text: masked(block, text, begin))

        return bind(
            reached,
            lambda at: F.concat(
                F.array_join(F.transform(blocks, lambda b, i: part(b, F.get(at, i), F.get(at, i + 1))), ""),
                F.substring(body, F.element_at(at, -1) + 1, F.length(body)),
            ),
        )

    clean = bind(_blocks(F.col("secrets")), rebuilt)
    replaced = F.when(F.size("secrets") == 0, body).otherwise(clean)
    return find_secrets(documents, text).select(
        *((replaced if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns)
    )
