"""Data-quality reports of the delivery source, from the declared table specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import normalize_code
from larder.operators.checks import duplicate_values, orphan_counts, rule_violations, threshold_report, union_all
from larder.plans.cleaning import DELIVERED, ORDER_STATUSES, latest
from larder.sources.tables import SPECS, TABLE_NAMES


def _latest(tables: dict[str, DataFrame], name: str, *columns: str) -> DataFrame:
    return latest(tables[name], name, columns)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values breaking the source's uniqueness rules (latest version per key)."""
    active = F.col("is_active")
    email = F.lower(F.trim("email"))
    customers = _latest(tables, "customers", "tax_id", "email", "is_active")
    parts = [
        duplicate_values(_latest(tables, "categories", "name"), "categories.name", ["name"]),
        duplicate_values(
            _latest(tables, "zones", "district", "city", "state"),
            "zones.district_city_state",
            ["district", "city", "state"],
        ),
        duplicate_values(_latest(tables, "coupons", "code"), "coupons.code", ["code"]),
        duplicate_values(_latest(tables, "restaurants", "tax_id"), "restaurants.tax_id", ["tax_id"]),
        duplicate_values(customers, "customers.tax_id", ["tax_id"]),
        duplicate_values(_latest(tables, "couriers", "tax_id"), "couriers.tax_id", ["tax_id"]),
        duplicate_values(customers.withColumn("email", email), "customers.email_active", ["email"], where=active),
        duplicate_values(_latest(tables, "payments", "order_id"), "payments.order_id", ["order_id"]),
        duplicate_values(_latest(tables, "reviews", "order_id"), "reviews.order_id", ["order_id"]),
    ]
    return union_all(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of every declared reference (children: latest version per key)."""
    parts = []
    for child, spec in SPECS.items():
        if not spec.references:
            continue
        refs = {
            column: (tables[parent], SPECS[parent].key, f"{child}.{column}")
            for column, parent in spec.references.items()
        }
        parts.append(orphan_counts(_latest(tables, child, *refs), refs))
    return union_all(parts)


RATING_COLUMNS = ("restaurant_rating", "delivery_rating", "rating")


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the allowed code lists and numeric ranges (latest version per key)."""
    def codes(c, allowed):
        return normalize_code(c).isin(list(allowed))

    frames = [
        rule_violations(_latest(tables, "delivery_orders", "status"), {"order_status": codes("status", ORDER_STATUSES)}),
        rule_violations(
            _latest(tables, "payments", "method", "payment_status"),
            {
                "payment_method": codes("method", ("PIX", "CARD", "CASH")),
                "payment_status": codes("payment_status", ("APPROVED", "PENDING", "REFUNDED")),
            },
        ),
        rule_violations(
            _latest(tables, "restaurants", "status"),
            {"restaurant_status": codes("status", ("ACTIVE", "INACTIVE", "SUSPENDED"))},
        ),
        rule_violations(
            _latest(tables, "couriers", "status", "vehicle"),
            {
                "courier_status": codes("status", ("ACTIVE", "INACTIVE")),
                "courier_vehicle": codes("vehicle", ("MOTORBIKE", "BICYCLE", "CAR")),
            },
        ),
        rule_violations(_latest(tables, "menu_items", "price"), {"menu_price": F.col("price") > 0}),
        rule_violations(_latest(tables, "order_lines", "quantity"), {"line_quantity": F.col("quantity") > 0}),
        rule_violations(
            _latest(tables, "reviews", *RATING_COLUMNS), {c: F.col(c).between(1, 5) for c in RATING_COLUMNS}
        ),
    ]
    return union_all(frames)


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared required or length-limited column: nulls and too-long values."""
    frames = []
    for name, spec in SPECS.items():
        checked = [c for c in spec.declared() if c.required or c.max_length]
        if not checked:
            continue
        rows = _latest(tables, name, *[c.name for c in checked])
        aggs = []
        for c in checked:
            nulls = F.count_if(F.col(c.name).isNull()) if c.required else F.lit(0)
            too_long = F.count_if(F.length(c.name) > c.max_length) if c.max_length else F.lit(0)
            aggs += [nulls.cast("long").alias(f"{c.name}__n"), too_long.cast("long").alias(f"{c.name}__l")]
        counts = rows.agg(*aggs)
        stacked = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c.name).alias("column_name"),
                    F.col(f"{c.name}__n").alias("nulls"),
                    F.col(f"{c.name}__l").alias("too_long"),
                )
                for c in checked
            ]
        )
        frames.append(counts.select(F.inline(stacked)))
    return union_all(frames)


# Seven main tables must hold 10,000 keys; orders also 50,000.
MINIMUM_ROWS = (
    ("customers", 10_000),
    ("addresses", 10_000),
    ("menu_items", 10_000),
    ("delivery_orders", 10_000),
    ("order_lines", 10_000),
    ("payments", 10_000),
    ("reviews", 10_000),
    ("delivery_orders", 50_000),
)


def key_counts(tables: dict[str, DataFrame], names=None) -> DataFrame:
    """Per table: all rows and distinct values of its key (first column)."""
    frames = []
    for name in names or TABLE_NAMES:
        key = SPECS[name].key
        frames.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.count_distinct(key).cast("long").alias("keys"),
            )
        )
    return union_all(frames)


def check_minimum_rows(spark: SparkSession, tables: dict[str, DataFrame], minimums=MINIMUM_ROWS) -> DataFrame:
    """Every threshold with the table's distinct-key count and whether it is met."""
    names = sorted({t for t, _ in minimums})
    counts = key_counts(tables, names).select("table_name", F.col("keys").alias("rows"))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("minimum", T.LongType())])
    thresholds = spark.createDataFrame(list(minimums), schema)
    return threshold_report(counts, thresholds)


def check_order_lifecycle(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders whose pickup and delivery times contradict their status; reviews of undelivered orders."""
    s = F.col("status")
    picked, delivered = F.col("picked_up_at").isNotNull(), F.col("delivered_at").isNotNull()
    order_rules = rule_violations(
        orders,
        {
            "not_started_has_times": ~(s.isin("PREPARING", "CANCELLED") & (picked | delivered)),
            "in_transit_times": ~((s == "IN_TRANSIT") & (~picked | delivered)),
            "delivered_times": ~((s == DELIVERED) & (~picked | ~delivered)),
        },
    )
    undelivered = orders.where(s != DELIVERED).select("order_id")
    bad_reviews = reviews.select("order_id").join(undelivered, "order_id", "left_semi")
    review_rule = bad_reviews.agg(
        F.lit("review_not_delivered").alias("rule"), F.count(F.lit(1)).cast("long").alias("violations")
    )
    return order_rules.unionByName(review_rule)


# Order validity rules, checked in this order; an order is quarantined for the first it breaks.
QUARANTINE_RULES = ("bad_ordered_at", "bad_total", "bad_status", "unknown_customer", "unknown_restaurant")


def judge_orders(orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The latest version of each order with ``reason``, the first rule it breaks (null: valid)."""
    from larder.functions import parse_timestamp
    o = latest(orders, "delivery_orders")
    cust = customers.select(F.col("customer_id").alias("_c")).distinct().withColumn("_known_c", F.lit(True))
    rest = restaurants.select(F.col("restaurant_id").alias("_r")).distinct().withColumn("_known_r", F.lit(True))
    j = o.join(cust, o["customer_id"] == cust["_c"], "left").join(rest, o["restaurant_id"] == rest["_r"], "left")
    reason = (
        F.when(parse_timestamp("ordered_at").isNull(), "bad_ordered_at")
        .when(~F.coalesce(F.col("total_amount") > 0, F.lit(False)), "bad_total")
        .when(~F.coalesce(normalize_code("status").isin(list(ORDER_STATUSES)), F.lit(False)), "bad_status")
        .when(F.col("_known_c").isNull(), "unknown_customer")
        .when(F.col("_known_r").isNull(), "unknown_restaurant")
    )
    return j.withColumn("reason", reason).drop("_c", "_known_c", "_r", "_known_r")


def coupon_validity_violations(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Cleaned orders whose coupon was unknown, inactive or used outside its validity dates.

    Each order is reported once, with the first rule it breaks in that order;
    an order without an order date is only checked for the first two rules.
    """
    known = latest(coupons, "coupons", ["is_active", "starts_on", "ends_on"]).select(
        "coupon_id", "is_active", "starts_on", "ends_on", F.lit(True).alias("_known")
    )
    used = orders.where(F.col("coupon_id").isNotNull()).select(
        "order_id", "coupon_id", F.to_date("ordered_at").alias("order_date")
    )
    j = used.join(known, "coupon_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_coupon")
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), "inactive_coupon")
        .when(~F.col("order_date").between(F.col("starts_on"), F.col("ends_on")), "outside_validity")
    )
    return j.select("order_id", "coupon_id", reason.alias("reason")).where(F.col("reason").isNotNull())
