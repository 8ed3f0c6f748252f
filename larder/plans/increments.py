"""Bronze and silver brought up to date with newly landed rows only.

Bronze grows by a folder of rows.  A silver table is stored in blocks of
neighbouring keys, and a load reads and rewrites only the blocks that hold a key
it lands; since keys rise with time, these are few.  The result is what cleaning
all history would give.  For that, a key that its cleaner drops leaves a mark of
its last version, so that an older version landing late cannot bring it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.dedup import RECENCY
from larder.plans import cleaning
from larder.plans.jobs import LOAD_DATE
from larder.plans.pipeline import (
    BY_UPDATE,
    for_each_table,
    gold_incremental_load,
    landing_incremental_extract,
    publish_layer,
    serving_export,
    with_lineage,
)
from larder.sources import landing as landing_area
from larder.sources.lake import BLOCK, Lake, block_of, new_stamp
from larder.sources.tables import SPECS, TABLE_NAMES

BLOCK_KEYS = 1_000_000
STAMP = "_silver_processed_at"
REPORT = "table_name string, inserted long, updated long, removed long, unchanged long"


def _dropped(table: str) -> str:
    return f"{table}_dropped"


def _marks(rows: DataFrame, cleaned: DataFrame, key: str) -> DataFrame:
    """Key and recency of the rows that cleaning left out."""
    return rows.select(key, *RECENCY).join(cleaned.select(key), key, "left_anti")


def merge_silver(
    lake: Lake,
    table: str,
    landed: DataFrame,
    processed_at: dt.datetime,
    block_keys: int = BLOCK_KEYS,
    history: DataFrame | None = None,
) -> tuple[int, int, int, int]:
    """Merge newly landed rows into a silver table.

    Returns the keys inserted, updated, removed and unchanged.  Rows that are
    not newer than what the table knows change nothing, so a load may be repeated.
    ``history``, all rows landed before, is read only if the table was last
    loaded whole, which leaves no marks.
    """
    key, filtered = SPECS[table].key, table in cleaning.FILTERED_BY
    touched = {r[0] for r in landed.select(block_of(key, block_keys)).distinct().collect()}
    old = lake.read_blocks("silver", table, touched)
    marks = lake.read_blocks("silver", _dropped(table), touched) if filtered else None
    if filtered and old is not None and history is not None and not lake.exists("silver", _dropped(table)):
        marks = _marks(cleaning.latest(history, table, ()), lake.read("silver", table), key)
    columns = [*landed.columns, STAMP]

    def versions(wanted: list[str]) -> DataFrame:
        """What the table knows and what landed, with the given columns."""
        rows = cleaning.tidy(landed.withColumn("_kept", cleaning.is_kept(table)), table)
        rows = rows.withColumns({STAMP: F.lit(processed_at).cast("timestamp"), "_known": F.lit(False)})
        rows = rows.select(*wanted, "_kept", "_known")
        if old is not None:
            rows = rows.unionByName(old.select(*wanted, F.lit(True).alias("_kept"), F.lit(True).alias("_known")))
        if marks is not None:
            known = marks.select(key, *RECENCY, F.lit(False).alias("_kept"), F.lit(True).alias("_known"))
            rows = rows.unionByName(known, allowMissingColumns=True)
        return rows

    def newest(rows: DataFrame) -> DataFrame:
        """The newest version of each key; of equally new ones the one known before."""
        order = [*RECENCY, "_known", "_kept"]
        packed = F.struct(*order, *[c for c in rows.columns if c not in (BLOCK, key, *order)])
        had = F.bool_or(F.col("_known") & F.col("_kept")).alias("_had")
        best = rows.groupBy(BLOCK, key).agg(F.max(packed).alias("_best"), had)
        return best.select(BLOCK, key, "_had", *[F.col("_best")[c].alias(c) for c in rows.columns if c not in (BLOCK, key)])

    changes = Observation(f"merge_{table}_{new_stamp()}")
    kinds = {"inserted": "_kept and not _had", "updated": "_kept and _had", "removed": "not _kept and _had"}
    counts = [F.count_if(F.expr(f"not _known and {kind}")).alias(name) for name, kind in kinds.items()]
    lake.replace_blocks(
        versions(columns), "silver", table, key, block_keys, touched,
        lambda rows: newest(rows).observe(changes, *counts).where("_kept").select(*columns, BLOCK),
    )
    if filtered:
        # Marks last: a load stopped before them finds the dropped rows again.
        lake.replace_blocks(
            versions([key, *RECENCY]), "silver", _dropped(table), key, block_keys, touched,
            lambda rows: newest(rows).where("not _kept").select(key, *RECENCY, BLOCK),
        )
    inserted, updated, removed = (int(changes.get[name]) for name in kinds)
    return inserted, updated, removed, lake.read("silver", table).count() - inserted - updated


def silver_incremental_load(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    lake: Lake,
    processed_at: dt.datetime,
    block_keys: int = BLOCK_KEYS,
    history: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Bring newly landed rows of every table into silver; reports what changed for each."""

    def merge(t: str) -> tuple:
        return (t, *merge_silver(lake, t, landed[t], processed_at, block_keys, (history or {}).get(t)))

    return spark.createDataFrame(for_each_table(merge, [t for t in TABLE_NAMES if t in landed]), REPORT)


def add_run(spark: SparkSession, lake: Lake, run_id: str, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Bring one landing run into bronze and silver; a repeated run replaces its own rows."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landed, history = {}, {}
    for t in TABLE_NAMES:
        rows = landing_area.read_runs(spark, lake.landing, t, [run_id])
        if rows is not None:
            landed[t] = with_lineage(rows, t, now)
            history[t] = lake.read("bronze", t)
    for_each_table(lambda t: lake.add_rows(landed[t], "bronze", t, run_id.replace("/", "")), landed)
    # The stored copy is read several times, and faster than the landed text.
    landed = {t: lake.read("bronze", t).where(F.col("_ingested_at") == F.lit(now).cast("timestamp")) for t in landed}
    return silver_incremental_load(spark, landed, lake, now, block_keys, history)


def daily_incremental_refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    lake: Lake,
    run_id: str,
    target=None,
    publish_root: str | None = None,
    load_date: dt.date = LOAD_DATE,
) -> DataFrame:
    """Daily load on top of an earlier full load; returns the appended facts."""
    run = run_id.replace("/", "")
    landing_incremental_extract(spark, sources, lake, run_id, BY_UPDATE)
    add_run(spark, lake, run_id)
    appended = gold_incremental_load(spark, lake, run, load_date)
    if target is not None:
        serving_export(spark, lake, target)
    if publish_root:
        for layer in ("landing", "bronze", "silver", "gold"):
            publish_layer(spark, lake, layer, publish_root, verify=False)
    return appended
