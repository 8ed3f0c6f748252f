"""What was known of each key after every landing run, and lookups as of a run.

A table of states has one row per key and run that landed it: the run and
``version``, the latest version landed so far.  Because the latest of more rows
is the latest of their latest versions, states can be continued batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.dedup import RECENCY
from larder.operators.keys import key_offset, number_rows

RUN, UNTIL, VERSION = "run", "until", "version"


def landed_states(rows: DataFrame, earlier: DataFrame | None, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, ``run`` and ``version`` after each run in ``rows``, going on from the ``earlier`` states."""
    version = F.struct(*RECENCY, *columns)
    new = rows.groupBy(key, F.col("landing_run").alias(RUN)).agg(F.max(version).alias(VERSION))
    if earlier is not None:
        known = earlier.join(new.select(key), key, "left_semi").groupBy(key).agg(F.max(VERSION).alias(VERSION))
        new = new.unionByName(known.withColumn(RUN, F.lit("")))
    so_far = Window.partitionBy(key).orderBy(RUN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new.select(key, RUN, F.max(VERSION).over(so_far).alias(VERSION)).where(F.col(RUN) != "")


def spans(states: DataFrame, key: str) -> DataFrame:
    """``states`` with ``until``, the run that replaced each (null: still valid)."""
    return states.withColumn(UNTIL, F.lead(RUN).over(Window.partitionBy(key).orderBy(RUN)))


def holds(span: str, run: Column) -> Column:
    """Whether the row aliased ``span`` was valid just after ``run``."""
    return (F.col(f"{span}.{RUN}") <= run) & (F.col(f"{span}.{UNTIL}").isNull() | (run < F.col(f"{span}.{UNTIL}")))


def as_of(rows: DataFrame, spanned: DataFrame, key: str, columns: dict[str, Column], at: str = RUN) -> DataFrame:
    """Each row with the values that its ``key`` had just after the run in ``at`` (nulls if it had none).

    ``columns`` names values of the row aliased ``span``.  Every row meets one span at
    most, so rows neither multiply nor vanish.
    """
    found = rows.alias("row").join(
        spanned.alias("span"), (F.col(f"row.{key}") == F.col(f"span.{key}")) & holds("span", F.col(f"row.{at}")), "left"
    )
    return found.select("row.*", *[value.alias(name) for name, value in columns.items()])


def open_versions(
    described: DataFrame, earlier: DataFrame, key: str, tracked: Sequence[str], sk: str
) -> DataFrame:
    """The rows of ``described`` that open a version of a type-2 dimension, numbered after ``earlier``.

    ``described`` has one row per key and run at which the key was looked at.  A
    row opens a version if it is the key's first or differs from the one before
    in a ``tracked`` column, null-safely.  Keys are numbered run by run, changed
    members before new ones, then by ``key``, so they do not depend on how runs
    are dealt to calls.
    """
    last = earlier.join(described.select(key), key, "left_semi").groupBy(key)
    last = last.agg(F.max(F.struct(RUN, *tracked)).alias("last")).select(key, "last.*")
    rows = described.withColumn("_given", F.lit(True)).unionByName(last, allowMissingColumns=True)
    in_order = Window.partitionBy(key).orderBy(RUN)
    first = F.lag(RUN).over(in_order).isNull()
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
    opened = rows.select("*", first.alias("_first"), (first | differs).alias("_opens")).where("_given and _opens")
    numbered = number_rows(opened, [RUN, "_first", key], sk, start=key_offset(earlier, sk))
    return numbered.select(sk, *described.columns)
