"""Deduplication operators.

Both are aggregations rather than windows, so Spark combines rows on the map
side before the shuffle: a key that holds a large share of all rows is reduced
to one row per input partition instead of landing whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENCY = ("updated_at", "landing_run")


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    ``order_by`` is compared left to right (nulls lowest); rows still tied are
    resolved by the remaining columns, so the pick is deterministic.  Returns
    ``keys`` followed by ``columns`` (default: every other column, in input
    order).
    """
    keys = list(keys)
    order_by = [c for c in order_by if c not in keys]
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order_by and c not in keys]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in columns if c not in keys])


def latest_per_key(
    df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str] = RECENCY
) -> DataFrame:
    """Latest version of every key: greatest ``updated_at``, then ``landing_run``.

    Rows still tied are identical by the landing contract, so any of them is
    the answer.  Columns keep their input order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    picked = pick_per_key(df, keys, order_by)
    return picked.select(*df.columns)


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ("landing_run",), keep: str = "min") -> DataFrame:
    """Rows that repeat in every column except ``ignore`` collapse into one.

    Nulls count as equal.  Each ignored column keeps its smallest (``keep='min'``)
    or greatest value within the group.  Applying it twice changes nothing.
    """
    ignore = [c for c in ignore if c in df.columns]
    business = [c for c in df.columns if c not in ignore]
    pick = F.min if keep == "min" else F.max
    out = df.groupBy(*business).agg(*[pick(c).alias(c) for c in ignore])
    return out.select(*df.columns)
