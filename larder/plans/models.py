"""Predictive models trained with Spark ML on the cleaned order history.

Both models use only facts known when an order is placed: its restaurant and
that restaurant's zone, the customer, the hour and weekday of ordering, the
number of lines and the item amount.  Per-restaurant and per-customer history
enters as target encodings computed from training orders only (a grouped
aggregation joined back by key), so no label of a scored order leaks in.
Training and scoring are split by order time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.cleaning import CANCELLED, DELIVERED
from larder.plans.facts import PAYMENT_COLUMNS, latest_payment_per_order
from larder.session import materialize, work_folder

SPLIT_AT = dt.datetime(2026, 1, 1)
MINUTES_RANGE = (1, 300)
# Weight of the overall mean when smoothing a per-key mean of few orders.
SMOOTHING = 20.0
# Columns that the features read of an order.
ORDER_FEATURES = (
    "restaurant_id", "customer_id", "ordered_at", "status", "delivery_minutes", "items_amount", "discount",
)


def order_time_features(orders: DataFrame, lines: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per order: restaurant, zone, customer, hour, weekday, line count and item amount."""
    n_lines = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("double").alias("n_lines"))
    zone = restaurants.select("restaurant_id", "zone_id")
    return (
        orders.where(F.col("ordered_at").isNotNull())
        .select(
            "order_id", "restaurant_id", "customer_id", "ordered_at", "status", "delivery_minutes",
            F.hour("ordered_at").cast("double").alias("hour"),
            F.weekday("ordered_at").cast("double").alias("weekday"),
            F.col("items_amount").cast("double").alias("items_amount"),
            F.col("discount").cast("double").alias("discount"),
        )
        .join(n_lines, "order_id", "left")
        .join(zone, "restaurant_id", "left")
        .fillna({"n_lines": 0.0})
    )


def target_encoding(train: DataFrame, key: str, label: str, name: str, prior: float) -> DataFrame:
    """Smoothed mean of ``label`` per ``key`` over training rows."""
    return train.groupBy(key).agg(
        ((F.sum(label) + F.lit(SMOOTHING * prior)) / (F.count(F.lit(1)) + F.lit(SMOOTHING))).alias(name)
    )


def _encode(df: DataFrame, encodings: list[tuple[str, DataFrame, str]], prior: float) -> DataFrame:
    for key, enc, name in encodings:
        df = df.join(enc, key, "left").fillna({name: prior})
    return df


def delivery_minutes_predictions(
    orders: DataFrame, lines: DataFrame, restaurants: DataFrame, split_at: dt.datetime = SPLIT_AT, seed: int = 7
) -> DataFrame:
    """Predicted minutes for delivered orders placed on or after ``split_at``.

    Trained on delivered orders before ``split_at`` with a plausible duration
    (1 to 300 minutes), by gradient-boosted trees minimising absolute error.
    """
    feats = order_time_features(orders, lines, restaurants)
    labelled = feats.where(
        (F.col("status") == DELIVERED) & F.col("delivery_minutes").between(*MINUTES_RANGE)
    ).withColumn("label", F.col("delivery_minutes").cast("double"))
    before = F.col("ordered_at") < F.lit(split_at)
    train = labelled.where(before)
    score = labelled.where(~before)
    prior = float(train.agg(F.avg("label")).collect()[0][0] or 0.0)
    encodings = [
        ("restaurant_id", target_encoding(train, "restaurant_id", "label", "restaurant_minutes", prior),
         "restaurant_minutes"),
        ("zone_id", target_encoding(train, "zone_id", "label", "zone_minutes", prior), "zone_minutes"),
    ]
    inputs = ["hour", "weekday", "n_lines", "items_amount", "restaurant_minutes", "zone_minutes"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTRegressor(lossType="absolute", maxIter=40, maxDepth=5, stepSize=0.2, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(_encode(train, encodings, prior))
    scored = model.transform(_encode(score, encodings, prior))
    return scored.select("order_id", F.col("prediction").alias("predicted_minutes"))


def cancellation_scores(
    orders: DataFrame,
    lines: DataFrame,
    restaurants: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    split_at: dt.datetime = SPLIT_AT,
) -> DataFrame:
    """Cancellation probability of every order placed on or after ``split_at``.

    Learned by logistic regression from orders before ``split_at`` whose
    outcome is final (delivered or cancelled).  The payment method counts, but
    never the payment status, which records the outcome.
    """
    feats = order_time_features(orders, lines, restaurants)
    method = latest_payment_per_order(payments).select("order_id", "method")
    tenure = customers.select(
        "customer_id", F.col("starts_on").alias("customer_since")
    )
    feats = (
        feats.join(method, "order_id", "left")
        .fillna({"method": "NONE"})
        .join(tenure, "customer_id", "left")
        .withColumn(
            "tenure_days",
            F.coalesce(F.datediff(F.to_date("ordered_at"), "customer_since").cast("double"), F.lit(-1.0)),
        )
        .withColumn("has_discount", (F.col("discount") > 0).cast("double"))
        .withColumn("label", (F.col("status") == CANCELLED).cast("double"))
    )
    # Each encoding, the fit and the scoring read the features again.
    feats = materialize(feats)
    before = F.col("ordered_at") < F.lit(split_at)
    train = feats.where(before & F.col("status").isin(DELIVERED, CANCELLED))
    score = feats.where(~before)
    prior = float(train.agg(F.avg("label")).collect()[0][0] or 0.0)
    encodings = [
        ("customer_id", target_encoding(train, "customer_id", "label", "customer_rate", prior), "customer_rate"),
        ("restaurant_id", target_encoding(train, "restaurant_id", "label", "restaurant_rate", prior),
         "restaurant_rate"),
    ]
    stages = [
        StringIndexer(inputCol="method", outputCol="method_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_index"], outputCols=["method_vector"]),
        VectorAssembler(
            inputCols=["hour", "weekday", "n_lines", "items_amount", "has_discount", "tenure_days",
                       "customer_rate", "restaurant_rate", "method_vector"],
            outputCol="features",
        ),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]
    fitted = Pipeline(stages=stages).fit(_encode(train, encodings, prior))
    # The fitted model keeps its training summary and with it the session, which
    # cannot be sent to executors once a write has been observed; a loaded one does not.
    path = work_folder(orders.sparkSession, "cancellation-model")
    fitted.write().save(path)
    scored = PipelineModel.load(path).transform(_encode(score, encodings, prior))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "order_id", vector_to_array("probability")[1].alias("cancel_probability")
    )


def delivery_minutes_model(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans.jobs import Warehouse

    w = Warehouse.at(spark, root)
    return delivery_minutes_predictions(
        w.clean("delivery_orders", *ORDER_FEATURES), w.clean("order_lines", "order_id"), w.clean("restaurants", "zone_id")
    )


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans.jobs import Warehouse

    w = Warehouse.at(spark, root)
    return cancellation_scores(
        w.clean("delivery_orders", *ORDER_FEATURES),
        w.clean("order_lines", "order_id"),
        w.clean("restaurants", "zone_id"),
        w.clean("payments", *PAYMENT_COLUMNS),
        w.clean("customers", "starts_on"),
    )
