"""Constraint checks for tables that have no database to enforce them.

Each check is one aggregation or anti join and returns counts or offending
values; rules are data (lists of names and predicates), so a table's checks
are declared next to its schema.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_values(
    df: DataFrame, rule: str, columns: Sequence[str], where: Column | None = None, separator: str = "|"
) -> DataFrame:
    """Values of ``columns`` held by two or more rows; rows with a null never collide.

    Returns ``rule``, ``value`` (the columns as text joined by ``separator``)
    and ``rows``.
    """
    base = df if where is None else df.where(where)
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    base = base.where(not_null)
    value = F.concat_ws(separator, *[F.col(c).cast("string") for c in columns])
    grouped = base.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return grouped.select(F.lit(rule).alias("rule"), value.alias("value"), F.col("rows").cast("long"))


def orphan_counts(child: DataFrame, references: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Orphan counts of several references of one child table in one pass.

    ``references`` maps a child column to ``(parent, parent_key, name)``.  The
    child is read once; each reference adds a left join to the parent's
    distinct keys carrying a found-flag, and one aggregation counts, per
    reference, rows whose non-null reference found no parent.
    """
    rows = child.select(*references)
    for i, (column, (parent, parent_key, _)) in enumerate(references.items()):
        keys = parent.select(F.col(parent_key).alias(f"_k{i}")).distinct().withColumn(f"_found{i}", F.lit(True))
        rows = rows.join(keys, F.col(column) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
    counts = rows.agg(
        *[
            F.count_if(F.col(column).isNotNull() & F.col(f"_found{i}").isNull()).cast("long").alias(f"_o{i}")
            for i, column in enumerate(references)
        ]
    )
    stacked = F.array(
        *[
            F.struct(F.lit(name).alias("relation"), F.col(f"_o{i}").alias("orphans"))
            for i, (_, (_, _, name)) in enumerate(references.items())
        ]
    )
    return counts.select(F.inline(stacked))


def rule_violations(df: DataFrame, rules: dict[str, Column], name: str = "violations") -> DataFrame:
    """One row per rule: the number of rows where the rule's predicate is false.

    Predicates that evaluate to null (a null value) pass.  All rules are counted
    in one pass over ``df``.
    """
    counts = df.agg(*[F.count_if(~F.coalesce(p, F.lit(True))).alias(r) for r, p in rules.items()])
    stacked = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias(name)) for r in rules]
    )
    return counts.select(F.inline(stacked))


def threshold_report(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join per-table counts to ``(table_name, minimum)`` thresholds and flag each."""
    j = thresholds.join(counts, "table_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return j.select("table_name", F.col("minimum").cast("long"), rows.alias("rows"), (rows >= F.col("minimum")).alias("ok"))


class ThresholdsNotMet(RuntimeError):
    """Raised after reporting when a table holds fewer rows than its threshold."""


def enforce_thresholds(report: DataFrame) -> None:
    """Log every threshold of ``report`` (one row each), then fail if any was missed."""
    rows = report.orderBy("table_name", "minimum").collect()
    for r in rows:
        log.info("%s: %d rows, minimum %d, %s", r.table_name, r.rows, r.minimum, "met" if r.ok else "missed")
    missed = [f"{r.table_name} {r.rows} < {r.minimum}" for r in rows if not r.ok]
    if missed:
        raise ThresholdsNotMet(f"minimum row counts not met: {', '.join(missed)}")
