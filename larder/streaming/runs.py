"""Landing runs as a stream: several tables followed together, run by run.

A landing run delivers rows of many tables at once, so what a stream has to
remember is the last run it has seen.  The source below streams the names of
new runs; each micro-batch then reads its runs' rows of every table with
Spark's own readers.  No file times and no copies are involved, a run is never
split, and the caller decides how many runs make a batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from larder.sources.files import has_data_files

BATCH = "batch_id"


@dataclass
class LandedRows:
    """One table followed run by run: ``rows`` is the whole table, which may grow between calls."""

    rows: DataFrame
    runs_per_batch: int = 1000

    def each_batch(self, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
        """Call ``handle(rows, batch_id)`` with the rows of each batch of new runs."""

        def add(runs: list[str], batch_id: int) -> None:
            handle(self.rows.where(F.col("landing_run").between(runs[0], runs[-1])), batch_id)

        follow_runs(self.rows.sparkSession, landed_runs([self.rows]), add, checkpoint, self.runs_per_batch)


class RunReader(DataSourceStreamReader):
    """New runs in ascending order, ``per_batch`` at a time; an offset is the last run of a batch."""

    def __init__(self, options: dict[str, str]):
        self.runs = json.loads(options["runs"])
        self.per_batch = int(options["per_batch"])
        self.seen = options["after"]

    def initialOffset(self) -> dict:
        return {"run": ""}

    def latestOffset(self) -> dict:
        new = [run for run in self.runs if run > self.seen][: self.per_batch]
        return {"run": new[-1] if new else self.seen}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.seen = max(self.seen, end["run"])
        return [InputPartition([run for run in self.runs if start["run"] < run <= end["run"]])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return ((run,) for run in partition.value)


class LandingRuns(DataSource):
    """Streaming source of the landing runs listed in its options."""

    @classmethod
    def name(cls) -> str:
        return "landing_runs"

    def schema(self) -> str:
        return "landing_run string"

    def streamReader(self, schema) -> RunReader:
        return RunReader(self.options)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of a batch to the table at ``path``, in place of those it wrote before a stop."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(like: DataFrame, path: str, before: int | None = None, keep_batch: bool = False) -> DataFrame:
    """All rows of a table written in batches, or those of earlier batches; without any, no rows ``like`` the given."""
    spark = like.sparkSession
    if not has_data_files(spark, path):
        return like.limit(0)
    columns = [*_columns(like.drop(BATCH)), f"{BATCH} long"]
    rows = spark.read.schema(", ".join(columns)).parquet(path)
    rows = rows if before is None else rows.where(F.col(BATCH) < before)
    return rows if keep_batch else rows.drop(BATCH)


def read_last_batch(like: DataFrame, path: str, before: int) -> DataFrame:
    """The rows that the last batch before another left at ``path``, for tables that each batch writes whole."""
    rows = read_batches(like.withColumn(BATCH, F.lit(0).cast("long")), path, before, keep_batch=True)
    last = rows.agg(F.max(BATCH)).first()[0]
    return rows.where(F.col(BATCH) == (-1 if last is None else last)).drop(BATCH)


def _columns(df: DataFrame) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]


def landed_runs(tables: Sequence[DataFrame]) -> list[str]:
    """The landing runs that delivered rows of any of the tables, ascending."""
    named = reduce(DataFrame.unionByName, [rows.select("landing_run") for rows in tables])
    return sorted(r[0] for r in named.where("landing_run is not null").distinct().collect())


def follow_runs(
    spark: SparkSession,
    runs: Sequence[str],
    handle: Callable[[list[str], int], None],
    checkpoint: str,
    runs_per_batch: int = 1000,
) -> None:
    """Call ``handle(runs, batch_id)`` for the runs that this checkpoint has not seen yet, in order.

    A batch that was stopped is handled again with the same runs and the same
    id, so ``handle`` should write with ``write_batch``.  Runs are named by the
    time of their extraction: one that is older than the last handled is not new.
    """
    seen = f"{checkpoint}/seen"
    none = spark.createDataFrame([], "run string")
    last = read_batches(none, seen).agg(F.max("run")).first()[0]

    def batch(names: DataFrame, batch_id: int) -> None:
        new = sorted(r["landing_run"] for r in names.collect())
        if new:
            handle(new, batch_id)
            write_batch(spark.createDataFrame([(new[-1],)], "run string").coalesce(1), seen, batch_id)

    spark.dataSource.register(LandingRuns)
    options = {"runs": json.dumps(list(runs)), "per_batch": str(runs_per_batch), "after": last or ""}
    query = (
        spark.readStream.format(LandingRuns.name())
        .options(**options)
        .load()
        .writeStream.foreachBatch(batch)
        .option("checkpointLocation", f"{checkpoint}/query")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
