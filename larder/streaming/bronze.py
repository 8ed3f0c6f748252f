"""Landing files to bronze as a stream: each landed file is ingested exactly once.

The file source records which files it has read in the query's checkpoint and
the file sink commits each micro-batch atomically through its metadata log,
so stopping at any point and restarting from the checkpoint neither skips nor
repeats a file; files landed after a restart are picked up by the next run.
``_ingested_at`` is the micro-batch's own timestamp.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.checks import union_all
from larder.plans.pipeline import for_each_table
from larder.sources.landing import READ_OPTIONS
from larder.sources.tables import TABLE_NAMES, extract_schema
from larder.streaming.runs import follow_runs, landed_runs, read_batches, write_batch


# The file source skips files older than the newest by this much.  It also remembers
# the names of all younger ones, so choose the longest delay that a landing may have.
MAX_FILE_AGE = "3650d"


def landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "csv",
    max_files: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream of a table's landed files under ``path`` with its declared schema."""
    reader = spark.readStream.schema(extract_schema(table)).format(fmt).option("maxFileAge", max_file_age)
    if fmt == "csv":
        reader = reader.options(**READ_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def with_lineage(df: DataFrame, table: str) -> DataFrame:
    return df.select(
        *df.columns,
        F.current_timestamp().alias("_ingested_at"),
        F.lit(table).alias("_source_table"),
        F.lit("landing").alias("_source_layer"),
    )


def start_bronze_stream(
    spark: SparkSession,
    source: str,
    table: str,
    bronze: str,
    checkpoint: str,
    fmt: str = "csv",
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the landing-to-bronze stream of one table; returns the StreamingQuery."""
    out = with_lineage(landing_stream(spark, source, table, fmt, max_files), table)
    writer = (
        out.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .queryName(f"bronze_{table}_{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_from_landing_streams(
    spark: SparkSession, sources: dict[str, str], lake_root: str, fmt: str = "csv", max_files: int | None = None
) -> DataFrame:
    """Drain every table's landing stream into bronze; report bronze rows per table.

    The streams run side by side as independent queries of the session.
    """
    tables = [t for t in TABLE_NAMES if t in sources]
    started = {
        t: start_bronze_stream(
            spark, sources[t], t, f"{lake_root}/bronze_stream/{t}", f"{lake_root}/_streams/bronze_{t}", fmt, max_files
        )
        for t in tables
    }
    for q in started.values():
        q.awaitTermination()
    report = [(t, spark.read.parquet(f"{lake_root}/bronze_stream/{t}").count()) for t in tables]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(report, schema)


def bronze_from_runs(
    spark: SparkSession, read: Callable[[str], DataFrame], folder: str, checkpoint: str, runs_per_batch: int = 1000
) -> DataFrame:
    """Bring new landing runs of all tables into bronze together; report bronze rows per table.

    ``read`` returns a table's landed rows.  Every run is read once, also after
    a stop: a batch that was not finished replaces what it had written.
    """
    landed = {t: read(t) for t in TABLE_NAMES}

    def add(runs: list[str], batch_id: int) -> None:
        def load(t: str) -> None:
            rows = landed[t].where(F.col("landing_run").between(runs[0], runs[-1]))
            write_batch(with_lineage(rows, t), f"{folder}/{t}", batch_id)

        for_each_table(load, TABLE_NAMES)

    follow_runs(spark, landed_runs(list(landed.values())), add, checkpoint, runs_per_batch)
    counts = [
        read_batches(landed[t], f"{folder}/{t}").agg(F.lit(t).alias("table_name"), F.count("*").alias("rows"))
        for t in TABLE_NAMES
    ]
    return union_all(counts)
