"""Type-2 slowly changing dimensions as set-based DataFrame operations.

A dimension holds versions ``(sk, key..., attributes..., valid_from, valid_to,
is_current)``.  A version covers ``[valid_from, valid_to)``; the open version
ends on 9999-12-31.  ``scd2_merge`` returns the complete next snapshot, so a
plain file table can hold history without row-level updates: write the result
to a new snapshot and switch readers to it.

Merge rules (load date ``T``):

* a current version whose tracked attributes differ from the source row,
  null-safely, is closed (``valid_to = T``) and a successor runs from ``T``
  with the source row's values;
* differences only in untracked attributes change nothing;
* a source key without a current version gets a new current version;
* keys missing from the source stay as they are;
* existing surrogate keys never change; new ones continue from the highest:
  changed keys first, then new keys, each in ascending natural-key order;
* loading the same source again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.keys import key_offset, number_rows

OPEN_END = dt.date(9999, 12, 31)
VALID_FROM, VALID_TO, IS_CURRENT = "valid_from", "valid_to", "is_current"


def _date(d) -> Column:
    if isinstance(d, Column):
        return d.cast("date")
    return F.lit(d).cast("date")


def _differs(left: str, right: str, tracked: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2_initial(
    source: DataFrame, keys: Sequence[str], sk: str, load_date
) -> DataFrame:
    """First load: every source row current from ``load_date``, keys 1..N by natural key."""
    keys = list(keys)
    versions = source.select(
        *source.columns,
        _date(load_date).alias(VALID_FROM),
        F.lit(OPEN_END).alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
    )
    numbered = number_rows(versions, keys, sk)
    return numbered.select(sk, *source.columns, VALID_FROM, VALID_TO, IS_CURRENT)


def changed_columns(
    current: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str], name: str = "changed_columns"
) -> DataFrame:
    """Keys present on both sides whose tracked columns differ, null-safely.

    Returns ``keys`` and ``name``: the differing column names sorted
    alphabetically (never empty).
    """
    keys = list(keys)
    j = current.alias("d").join(source.alias("s"), keys, "inner")
    names = [
        F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(tracked)
    ]
    out = j.select(*keys, F.array_compact(F.array(*names)).alias(name))
    return out.where(F.size(name) > 0)


def scd2_merge(
    dim: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    sk: str,
    load_date,
) -> DataFrame:
    """Apply ``source`` (unique per key) to ``dim`` and return every version afterwards."""
    keys = list(keys)
    attrs = [c for c in source.columns if c not in keys]
    current = dim.where(F.col(IS_CURRENT))
    history = dim.where(~F.col(IS_CURRENT))
    t = _date(load_date)

    cur = current.withColumn("_present", F.lit(True))
    src = source.withColumn("_present", F.lit(True))
    j = cur.alias("d").join(src.alias("s"), keys, "full_outer")
    in_dim = F.col("d._present").isNotNull()
    in_src = F.col("s._present").isNotNull()
    changed = in_dim & in_src & _differs("d", "s", tracked)

    kept_current = j.where(in_dim).select(
        F.col(f"d.{sk}").alias(sk),
        *keys,
        *[F.col(f"d.{c}").alias(c) for c in attrs],
        F.col(f"d.{VALID_FROM}").alias(VALID_FROM),
        F.when(changed, t).otherwise(F.col(f"d.{VALID_TO}")).alias(VALID_TO),
        (~changed).alias(IS_CURRENT),
    )
    opened = j.where(in_src & (changed | ~in_dim)).select(
        *keys,
        *[F.col(f"s.{c}").alias(c) for c in attrs],
        t.alias(VALID_FROM),
        F.lit(OPEN_END).alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT),
        in_dim.alias("_was_known"),
    )
    # Changed keys first, then new keys, each by ascending natural key.
    opened = opened.withColumn("_new_first", ~F.col("_was_known")).drop("_was_known")
    numbered = number_rows(opened, ["_new_first", *keys], sk, start=key_offset(dim, sk))
    cols = [sk, *keys, *attrs, VALID_FROM, VALID_TO, IS_CURRENT]
    return history.select(*cols).unionByName(kept_current.select(*cols)).unionByName(
        numbered.select(*cols)
    )
