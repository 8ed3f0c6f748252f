"""References whose parent has not landed yet, followed run by run.

A load keeps the list of open references.  The next one looks only at new child
rows, at that list, and at which of its missing parents have landed since, so
the counts equal a check of all tables without reading them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.checks import union_all
from larder.operators.versions import RUN, landed_states
from larder.plans.pipeline import for_each_table
from larder.session import materialize
from larder.sources.tables import SPECS, TABLE_NAMES, extract_schema
from larder.streaming.runs import follow_runs, landed_runs, read_batches, read_last_batch, write_batch

CHILDREN = {t: spec.references for t, spec in SPECS.items() if spec.references}
PARENTS = sorted({parent for references in CHILDREN.values() for parent in references.values()})


def open_times(states: DataFrame, first_landed: DataFrame) -> DataFrame:
    """When each child's reference was open: ``child``, ``ref``, ``opened`` and ``resolved`` (null: still open).

    ``states`` has ``child``, ``ref`` and ``run`` (empty: already open before), and
    ``first_landed`` the first run of every parent.  Times that follow each other
    without a gap, because a new version refers to another missing parent, are
    one: ``opened`` is empty in the later part and ``resolved`` in the earlier.
    """
    in_order = Window.partitionBy("child").orderBy(RUN)
    spanned = states.withColumn("until", F.lead(RUN).over(in_order))
    found = spanned.join(first_landed, "ref", "left").where("ref is not null and (landed is null or landed > run)")
    times = found.select("child", "ref", RUN, F.least("until", "landed").alias("end"))
    goes_on = F.coalesce(F.lag("end").over(in_order) == F.col(RUN), F.lit(False))
    continued = F.coalesce(F.lead(RUN).over(in_order) == F.col("end"), F.lit(False))
    return times.select(
        "child",
        "ref",
        F.when(~goes_on & (F.col(RUN) != ""), F.col(RUN)).alias("opened"),
        F.when(~continued, F.col("end")).alias("resolved"),
        F.col("end").isNull().alias("is_open"),
    )


class ReferenceLedger:
    """Open references of the tables that ``read`` returns, kept under ``folder`` between loads."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame], folder: str):
        self.spark, self.read, self.folder = spark, read, folder

    def drain(self, checkpoint: str, runs_per_batch: int = 1000) -> None:
        follow_runs(self.spark, landed_runs([self.read(t) for t in TABLE_NAMES]), self.add, checkpoint, runs_per_batch)

    def _none(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _states(self, table: str, before: int | None = None) -> DataFrame:
        none = self.spark.createDataFrame([], extract_schema(table))
        like = landed_states(none, None, SPECS[table].key, list(CHILDREN[table]))
        return read_batches(like, f"{self.folder}/states/{table}", before)

    def _landed(self, table: str, before: int | None = None) -> DataFrame:
        return read_batches(self._none("ref long, landed string"), f"{self.folder}/parents/{table}", before)

    def add(self, runs: Sequence[str], batch_id: int) -> None:
        """Take in the rows of ``runs``; a batch that was stopped can be added again."""

        def new_rows(table: str) -> DataFrame:
            return self.read(table).where(F.col("landing_run").between(runs[0], runs[-1]))

        def keep_parents(table: str) -> None:
            seen = new_rows(table).groupBy(F.col(SPECS[table].key).alias("ref")).agg(F.min("landing_run").alias("landed"))
            new = seen.join(self._landed(table, batch_id), "ref", "left_anti")
            write_batch(new, f"{self.folder}/parents/{table}", batch_id)

        def keep_states(table: str) -> None:
            key, columns = SPECS[table].key, list(CHILDREN[table])
            states = landed_states(new_rows(table), self._states(table, batch_id), key, columns)
            write_batch(states, f"{self.folder}/states/{table}", batch_id)

        for_each_table(keep_parents, PARENTS)
        for_each_table(keep_states, CHILDREN)
        still_open = read_last_batch(self._none("relation string, child long, ref long"), f"{self.folder}/open", batch_id)
        times = []
        for table, references in CHILDREN.items():
            states = self._states(table).where(F.col(RUN) >= runs[0])
            for column, parent in references.items():
                relation = f"{table}.{column}"
                new = states.select(F.col(SPECS[table].key).alias("child"), F.col(f"version.{column}").alias("ref"), RUN)
                before = still_open.where(F.col("relation") == relation).select("child", "ref", F.lit("").alias(RUN))
                known = open_times(new.unionByName(before), self._landed(parent))
                times.append(known.select(F.lit(relation).alias("relation"), "*"))
        found = materialize(union_all(times))
        write_batch(found.where("is_open").select("relation", "child", "ref"), f"{self.folder}/open", batch_id)
        changes = [
            found.select("relation", F.col(name).alias("landing_run"), *[F.lit(int(name == n)).alias(n) for n in ("opened", "resolved")])
            for name in ("opened", "resolved")
        ]
        counts = union_all(changes).where("landing_run is not null").groupBy("relation", "landing_run")
        write_batch(counts.agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved")), f"{self.folder}/ledger", batch_id)

    def ledger(self) -> DataFrame:
        """Per relation and run with a change: references opened, resolved, and open after it."""
        like = self._none("relation string, landing_run string, opened long, resolved long")
        rows = read_batches(like, f"{self.folder}/ledger")
        so_far = Window.partitionBy("relation").orderBy("landing_run").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("still_open", F.sum(F.col("opened") - F.col("resolved")).over(so_far))
