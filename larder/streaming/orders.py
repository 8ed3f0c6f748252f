"""Stateful streams over landed orders and payments.

Micro-batches are processed with ``foreachBatch``; every write is keyed by the
batch id (dynamic partition overwrite), so a batch replayed after a failure
replaces its own output instead of adding to it, and the query checkpoint
records which files or runs each batch read.  Rows carry their landing run, so rules
that are defined per landing run hold whatever the micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import normalize_code, parse_timestamp
from larder.operators import latest_per_key
from larder.streaming.runs import BATCH, LandedRows, write_batch

def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    from larder.sources.files import has_data_files

    if not has_data_files(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < F.lit(batch_id))


def _run_stream(source: DataFrame | LandedRows, handler, checkpoint: str, name: str) -> None:
    """Handle everything that is new in a stream of landed files or in a table followed run by run."""
    if isinstance(source, LandedRows):
        source.each_batch(handler, checkpoint)
        return
    q = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    q.awaitTermination()


# --- latest status per order ---------------------------------------------------------


def latest_status_batch(batch: DataFrame) -> DataFrame:
    """Latest version of each order within one micro-batch, with normalised status."""
    rows = batch.select("order_id", "status", "updated_at", "landing_run")
    return latest_per_key(rows, "order_id").withColumn("status", normalize_code("status"))


def latest_status_table(changes: DataFrame) -> DataFrame:
    """The upserted table: per order the newest version among all batch changes.

    A version that arrives later with an older ``updated_at`` never wins.
    """
    return latest_per_key(changes.drop(BATCH), "order_id").select("order_id", "status", "updated_at", "landing_run")


def read_latest_status(spark: SparkSession, out: str) -> DataFrame:
    """Current status table: the newest compacted base plus the changes written after it."""
    from larder.sources.files import list_dirs

    changes = spark.read.parquet(f"{out}/changes")
    bases = [d for d in list_dirs(spark, f"{out}/base") if d.startswith("upto=")]
    if not bases:
        return latest_status_table(changes)
    newest = max(bases, key=lambda d: int(d.split("=", 1)[1]))
    upto = int(newest.split("=", 1)[1])
    base = spark.read.parquet(f"{out}/base/{newest}").withColumn(BATCH, F.lit(upto).cast("long"))
    return latest_status_table(base.unionByName(changes.where(F.col(BATCH) > F.lit(upto))))


def compact_latest_status(spark: SparkSession, out: str) -> int:
    """Write the resolved table as a new base covering every batch so far; returns that batch id.

    Later reads start from the base and only the changes written after it, so
    read cost stays bounded as the change log grows.
    """
    from larder.sources.files import exists

    changes = spark.read.parquet(f"{out}/changes")
    upto = changes.agg(F.max(BATCH)).collect()[0][0]
    if upto is None:
        return -1
    if exists(spark, f"{out}/base/upto={int(upto)}"):
        return int(upto)
    table = read_latest_status(spark, out)
    table.write.mode("overwrite").parquet(f"{out}/base/upto={int(upto)}")
    return int(upto)


def run_latest_order_status(spark: SparkSession, orders_stream: DataFrame | LandedRows, out: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch into the keyed status table; returns the drained table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_status_batch(batch), f"{out}/changes", batch_id)

    _run_stream(orders_stream, handle, checkpoint, f"latest_status_{abs(hash(out)) % 10**8}")
    return read_latest_status(spark, out)


# --- payments passed once ------------------------------------------------------------

def first_landings(payments: DataFrame) -> DataFrame:
    """Each payment as its earliest landing run delivered it."""
    columns = {"order_id": F.col("order_id"), "method": normalize_code("method"), "payment_status": normalize_code("payment_status")}
    landed = F.struct("landing_run", *[value.alias(name) for name, value in columns.items()])
    first = payments.groupBy("payment_id").agg(F.min(landed).alias("first"))
    return first.select(
        "payment_id", *[f"first.{name}" for name in columns], F.col("first.landing_run").alias("first_landing_run")
    )


def run_payment_dedup(
    spark: SparkSession, payments_stream: DataFrame | LandedRows, out: str, checkpoint: str
) -> DataFrame:
    """Pass every payment on once, as first landed; returns all that were passed on so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, earlier = first_landings(batch), _earlier_batches(spark, f"{out}/emitted", batch_id)
        if earlier is not None:
            new = new.join(earlier.select("payment_id"), "payment_id", "left_anti")
        write_batch(new, f"{out}/emitted", batch_id)

    _run_stream(payments_stream, handle, checkpoint, f"payment_dedup_{abs(hash(out)) % 10**8}")
    return spark.read.parquet(f"{out}/emitted").drop(BATCH)


# --- hourly distinct orders with a 48-hour watermark ---------------------------------

LATENESS_HOURS = 48


def accepted_order_hours(batch: DataFrame, previous_max, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Rows of a micro-batch that are not too late, as distinct (hour, order) pairs.

    The watermark before a landing run is the greatest event time of all
    earlier runs minus ``lateness_hours``; a row whose event time is below it is
    dropped.  Earlier runs are those of earlier micro-batches (``previous_max``)
    and the earlier runs inside this micro-batch (a running maximum over the
    batch's runs, a table of one row per run).
    """
    rows = batch.select("order_id", "landing_run", parse_timestamp("ordered_at").alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    per_run = rows.groupBy("landing_run").agg(F.max("event_time").alias("run_max"))
    before = Window.orderBy("landing_run").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lit(previous_max).cast("timestamp_ntz") if previous_max is not None else F.lit(None).cast("timestamp_ntz")
    marks = per_run.select(
        "landing_run", F.greatest(F.max("run_max").over(before), prev).alias("seen_max")
    ).select("landing_run", (F.col("seen_max") - F.expr(f"INTERVAL {lateness_hours} HOURS")).alias("watermark"))
    accepted = rows.join(marks, "landing_run", "inner").where(
        F.col("watermark").isNull() | (F.col("event_time") >= F.col("watermark"))
    )
    return accepted.select(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "order_id").distinct()


def hourly_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window_start").agg(F.count_distinct("order_id").alias("orders")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "orders"
    )


def run_order_kpis_hourly(spark: SparkSession, orders_stream: DataFrame | LandedRows, out: str, checkpoint: str) -> DataFrame:
    """Distinct orders per hour of ordering, dropping rows more than 48 hours late."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = _earlier_batches(spark, f"{out}/max_event_time", batch_id)
        previous_max = None
        if marks is not None:
            previous_max = marks.agg(F.max("max_event_time")).collect()[0][0]
        accepted = accepted_order_hours(batch, previous_max)
        write_batch(accepted, f"{out}/accepted", batch_id)
        batch_max = batch.select(parse_timestamp("ordered_at").alias("t")).agg(F.max("t").alias("max_event_time"))
        write_batch(batch_max, f"{out}/max_event_time", batch_id)

    _run_stream(orders_stream, handle, checkpoint, f"kpis_hourly_{abs(hash(out)) % 10**8}")
    return hourly_counts(spark.read.parquet(f"{out}/accepted").drop(BATCH))
