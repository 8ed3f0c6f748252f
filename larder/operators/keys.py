"""Gap-free surrogate keys without a single-partition window over the rows.

``number_rows`` gives every row its position 1..N in the order of a unique
natural key, exactly as ``row_number()`` over a global ordering would.  The
ordering key is cut into blocks that are known without looking at the data:
the leading columns together with the last column divided by ``block``.  As the
key is unique, a block of whole numbers holds at most ``block`` rows (twice
that around zero).  Rows are counted per block, a running sum over the blocks
gives each block's offset, and a window per block numbers its rows.

The plan is the same for every size and stays lazy: nothing is collected or
sampled, and only the table of blocks passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import materialize

DEFAULT_BLOCK = 1_000_000


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    start: int | Column = 0,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``name`` = start + 1..N in ascending ``order_by`` (a unique key, nulls first).

    The last column of ``order_by`` should be a whole number such as a source
    id; any other type makes one block per value, which suits small sets only
    (``number_scattered_rows`` numbers large ones).
    ``df`` appears twice in the plan, so it must be deterministic.  ``start``
    may be a column (a scalar subquery such as ``key_offset``).
    """
    *leading, last = order_by
    position = F.col(last)
    if isinstance(df.schema[last].dataType, T.IntegralType):
        position = F.call_function("div", position, F.lit(block))
    parts = {f"_block{i}": F.col(c) for i, c in enumerate(leading)} | {"_block": position}

    blocks = df.groupBy(*[c.alias(b) for b, c in parts.items()]).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*_ascending(list(parts))).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *[F.col(b).alias(f"{b}_at") for b in parts], F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )

    within = Window.partitionBy(*parts).orderBy(*_ascending(order_by))
    ranked = df.withColumns(parts).withColumn("_rank", F.row_number().over(within))
    same_block = [F.col(b).eqNullSafe(F.col(f"{b}_at")) for b in parts]
    first = start if isinstance(start, Column) else F.lit(start)
    key = (F.col("_rank") + F.col("_before") + first).cast("long")
    return ranked.join(offsets, same_block).select(*df.columns, key.alias(name))


def number_scattered_rows(df: DataFrame, order_by: Sequence[str], name: str, start: int | Column = 0) -> DataFrame:
    """As ``number_rows``, for keys without dense blocks: text, or ids scattered over a wide range.

    Rows are range-partitioned by ``order_by``, sorted and stored once, so a row's
    number is its place in its partition plus the rows of the partitions before.
    Nothing but one count for each partition is joined, whatever the keys look like.
    """
    in_order = _ascending(order_by)
    stored = materialize(df.repartitionByRange(*in_order).sortWithinPartitions(*in_order))
    # The upper bits of this id number the partition, the lower 33 the row within it.
    place = F.monotonically_increasing_id()
    placed = stored.select("*", F.shiftright(place, 33).alias("_part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    first = start if isinstance(start, Column) else F.lit(start)
    key = (F.col("_row") + F.col("_before") + 1 + first).cast("long")
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, key.alias(name))


def key_offset(df: DataFrame, name: str) -> Column:
    """Highest value of a surrogate key column (0 when empty) as a lazy scalar subquery."""
    return df.agg(F.coalesce(F.max(name), F.lit(0)).cast("long").alias("_offset")).scalar()


def continue_keys(existing: DataFrame, new_rows: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number ``new_rows`` after the highest key already in ``existing``."""
    return number_rows(new_rows, order_by, name, start=key_offset(existing, name))
