"""Exact top-n per group that survives a hot group.

A plain window partitioned by the group sends a hot group to one task.  Here
rows are first spread over ``spread`` sub-groups by a hash of ``spread_by``,
the top ``n`` of every sub-group is kept, and only those candidates (at most
``n * spread`` per group) meet in the final window.  The global top ``n`` of a
group is always among the union of its sub-group top ``n`` lists, so the result
is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_name: str = "rank",
    spread_by: Sequence[str] | None = None,
    spread: int = 16,
) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order_by`` order.

    ``order_by`` must be a total order within a group (add tie-breakers) so the
    answer is deterministic.  Adds ``rank_name`` = 1..k.
    """
    group_by = list(group_by)
    if spread_by and spread > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(spread))
        w1 = Window.partitionBy(*group_by, salt).orderBy(*order_by)
        df = df.withColumn("_pre", F.row_number().over(w1)).where(F.col("_pre") <= n).drop("_pre")
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
