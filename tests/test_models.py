"""Held-out accuracy of the delivery-time model and sanity of the cancellation scores."""

import pytest
from pyspark.sql import functions as F

from larder.plans import models
from larder.plans.jobs import Warehouse


def test_delivery_minutes_model_beats_the_mean_by_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    w = Warehouse.at(spark, root)
    labelled = w.clean("delivery_orders").where(
        (F.col("status") == "DELIVERED") & F.col("delivery_minutes").between(1, 300) & F.col("ordered_at").isNotNull()
    )
    mean = labelled.where(F.col("ordered_at") < "2026-01-01").agg(F.avg("delivery_minutes")).first()[0]
    pred = models.delivery_minutes_model(spark, root)
    scored = pred.join(labelled.select("order_id", "delivery_minutes"), "order_id")
    r = scored.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("delivery_minutes"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("delivery_minutes"))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n == labelled.where(F.col("ordered_at") >= "2026-01-01").count()
    assert r.mae <= 0.95 * r.base


def test_cancellation_scores_are_probabilities_for_every_new_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    scores = models.cancellation_risk_model(spark, root)
    new_orders = Warehouse.at(spark, root).clean("delivery_orders").where(F.col("ordered_at") >= "2026-01-01")
    assert scores.count() == new_orders.count()
    assert scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0


def test_cancellation_scores_can_be_collected_after_an_observed_write(spark, data_dir, scratch):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.parquet(f"{scratch}/observed")
    assert seen.get["n"] == 3
    assert len(models.cancellation_risk_model(spark, f"{data_dir}/sf0.001").collect()) > 0


def test_cancellation_features_are_kept_once_and_read_only_their_columns(spark, data_dir, monkeypatch):
    class Kept(Exception):
        pass

    def keep(df):
        raise Kept(df._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(models, "materialize", keep)
    with pytest.raises(Kept) as found:
        models.cancellation_risk_model(spark, f"{data_dir}/sf0.001")
    aggregated = [line for line in str(found.value).splitlines() if "Aggregate" in line]
    assert aggregated and not any(c in line for line in aggregated for c in ("note", "unit_price", "tax_id", "paid_at"))
