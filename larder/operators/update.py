"""Set-based keyed update (the DataFrame form of ``UPDATE ... FROM``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] | str,
    columns: Sequence[str],
    flag: str | None = "updated",
) -> DataFrame:
    """Patch ``columns`` of ``target`` from ``changes`` (unique per key).

    Unmatched rows and other columns are untouched; no row is added or
    removed.  ``flag`` (when given) is true exactly when a change row exists and
    at least one patched value differs, null-safely.  Applying the same changes
    twice gives the same table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    patch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True)
    )
    joined = target.join(patch, keys, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    if flag:
        differs = [~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in columns]
        any_diff = differs[0]
        for d in differs[1:]:
            any_diff = any_diff | d
        out.append((F.coalesce(F.col("_matched"), F.lit(False)) & any_diff).alias(flag))
    return joined.select(*out)
