"""Alerts for orders that are still unfinished long after they were placed.

Silence is what makes an order overdue, so an alert must not wait for another
row of it.  Unfinished orders are therefore carried from batch to batch, and
judged after every run, whatever that run delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import normalize_code, parse_timestamp
from larder.operators.versions import RUN, landed_states, spans
from larder.session import materialize
from larder.streaming.runs import LandedRows, follow_runs, landed_runs, read_batches, read_last_batch, write_batch

COLUMNS = ("status", "ordered_at")
FINISHED = ("DELIVERED", "CANCELLED")
HOURS = 48


def _judged(states: DataFrame, hours: int) -> DataFrame:
    """``status``, whether it is ``finished``, and ``due``, the last run name that is not too late for it."""
    status = normalize_code("version.status")
    placed = parse_timestamp("version.ordered_at")
    due = F.date_format(placed + F.expr(f"INTERVAL {hours} HOURS"), "yyyy/MM/dd/HHmmss")
    finished = F.coalesce(status.isin(*FINISHED), F.lit(False))
    return states.select("order_id", RUN, status.alias("status"), finished.alias("finished"), due.alias("due"))


def overdue_orders(orders: LandedRows, folder: str, checkpoint: str, hours: int = HOURS) -> DataFrame:
    """Take in new runs; returns every order that was ever overdue after a run.

    ``alerted_run`` is the first such run and ``alerted_status`` the status then;
    ``closed_run`` is the first later run after which the order was finished.
    """
    spark = orders.rows.sparkSession
    like_states = landed_states(orders.rows, None, "order_id", COLUMNS)
    like_waiting = spark.createDataFrame([], "order_id long, run string, status string, finished boolean, due string")
    like_alerts = spark.createDataFrame([], "order_id long, alerted_run string, alerted_status string")
    like_closed = spark.createDataFrame([], "order_id long, closed_run string")

    def add(runs: list[str], batch_id: int) -> None:
        rows = orders.rows.where(F.col("landing_run").between(runs[0], runs[-1]))
        earlier = read_batches(like_states, f"{folder}/states", batch_id)
        write_batch(landed_states(rows, earlier, "order_id", COLUMNS), f"{folder}/states", batch_id)
        new = _judged(read_batches(like_states, f"{folder}/states").where(F.col(RUN) >= runs[0]), hours)
        waiting = read_last_batch(like_waiting, f"{folder}/waiting", batch_id).withColumn(RUN, F.lit(""))
        alerted = read_batches(like_alerts, f"{folder}/alerts", batch_id)

        # The batch's runs are few; an unfinished order looks for its first late one.
        names = F.array(*[F.lit(run) for run in runs])
        late = F.filter(
            names, lambda run: (run >= F.col(RUN)) & (run > F.col("due")) & (F.col("until").isNull() | (run < F.col("until")))
        )
        candidates = spans(new.unionByName(waiting), "order_id").where("not finished and due is not null")
        candidates = materialize(
            candidates.join(alerted, "order_id", "left_anti").withColumn("alerted_run", F.array_min(late))
        )
        first = F.min(F.struct("alerted_run", "status"))
        alerts = candidates.where("alerted_run is not null").groupBy("order_id").agg(first.alias("first"))
        alerts = alerts.select("order_id", "first.alerted_run", F.col("first.status").alias("alerted_status"))
        write_batch(alerts, f"{folder}/alerts", batch_id)
        left = candidates.where("until is null").join(alerts, "order_id", "left_anti")
        write_batch(left.select(*like_waiting.columns), f"{folder}/waiting", batch_id)
        closed = new.where("finished").join(read_batches(like_alerts, f"{folder}/alerts"), "order_id")
        closed = closed.where(F.col(RUN) > F.col("alerted_run")).groupBy("order_id").agg(F.min(RUN).alias("closed_run"))
        write_batch(closed, f"{folder}/closed", batch_id)

    follow_runs(spark, landed_runs([orders.rows]), add, checkpoint, orders.runs_per_batch)
    closed = read_batches(like_closed, f"{folder}/closed").groupBy("order_id").agg(F.min("closed_run").alias("closed_run"))
    return read_batches(like_alerts, f"{folder}/alerts").join(closed, "order_id", "left")
