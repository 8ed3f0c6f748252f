"""Business metrics and reports over the order fact and the cleaned tables.

Every metric is one aggregation: partial aggregates are combined on the map
side, so hot keys (a restaurant with a large share of orders) cost no more
than any other.  Money is summed as exact decimals; ratios are doubles and
null, never an error, when undefined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import month_start, normalize_code, parse_timestamp, week_start
from larder.operators import latest_per_key, top_n_per_group
from larder.operators.versions import landed_states, spans
from larder.plans.cleaning import CANCELLED, DELIVERED
from larder.plans.facts import latest_review_per_order

MONEY = "decimal(20,2)"


def _cancelled(status: str = "status") -> Column:
    return F.col(status) == CANCELLED


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def average_ticket(fact: DataFrame) -> DataFrame:
    """Sum of order totals over the number of orders, every status counted."""
    return fact.agg(_ratio(F.sum("total_amount"), F.count(F.lit(1))).alias("average_ticket"))


def cancellation_rate(fact: DataFrame) -> DataFrame:
    """Cancelled orders as a percentage of all orders."""
    return fact.agg(
        _ratio(F.lit(100) * F.count_if(_cancelled()), F.count(F.lit(1))).alias("cancellation_rate")
    )


def average_delivery_time(fact: DataFrame) -> DataFrame:
    """Mean delivery minutes over orders that have a value, whatever their status."""
    return fact.agg(F.avg(F.col("delivery_minutes").cast("double")).alias("average_delivery_minutes"))


def average_rating(fact: DataFrame) -> DataFrame:
    """Mean overall rating over rated orders."""
    return fact.agg(F.avg(F.col("rating").cast("double")).alias("average_rating"))


def total_revenue(fact: DataFrame) -> DataFrame:
    """Exact sum of order totals excluding cancelled orders."""
    return fact.agg(
        F.sum(F.when(~_cancelled(), F.col("total_amount"))).cast(MONEY).alias("total_revenue")
    )


def delivered_orders(fact: DataFrame) -> DataFrame:
    """Number of delivered orders."""
    return fact.agg(F.count_if(F.col("status") == DELIVERED).cast("long").alias("delivered_orders"))


def items_sold(lines: DataFrame) -> DataFrame:
    """Total quantity over cleaned order lines."""
    return lines.agg(F.sum("quantity").cast("long").alias("items_sold"))


def orders_by_period(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders per day, per Monday-started week and per month, through the calendar."""
    days = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("orders"))
        .join(calendar.select("date_key", "date"), "date_key", "inner")
    )
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("date").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), week_start("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start("date").alias("period_start")),
    )
    exploded = days.select(F.inline(grains), "orders")
    return exploded.groupBy("grain", "period_start").agg(F.sum("orders").cast("long").alias("orders"))


def revenue_by_zone(
    orders: DataFrame, restaurants: DataFrame, by=("zone", "city"), key: str = "restaurant_key"
) -> DataFrame:
    """Orders and revenue per zone and city of the restaurant that each order points to by ``key``.

    Takes the stored fact and restaurant dimension, or orders and restaurants
    with their natural key.  Orders without a restaurant fall into one row of
    null zone and city.
    """
    by = list(by)
    j = orders.select(key, "total_amount").join(restaurants.select(key, *by), key, "left")
    return j.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY).alias("revenue")
    )


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Orders, revenue and the four headline averages over one fact slice."""
    n = F.count(F.lit(1))
    revenue = F.sum("total_amount").cast(MONEY)
    return fact.agg(
        n.alias("orders"),
        revenue.alias("revenue"),
        _ratio(revenue, n).alias("average_ticket"),
        _ratio(F.lit(100) * F.count_if(_cancelled()), n).alias("cancellation_rate"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("average_delivery_minutes"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
    )


def kpi_slice(
    orders: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    zones=None,
    methods=None,
    statuses=None,
) -> DataFrame:
    """Headline KPIs for a dashboard slice; each given filter keeps only matching rows.

    ``orders`` carry their measures, ``ordered_at``, the ``zone`` of their
    restaurant and the ``method`` and ``payment_status`` of their payment.  A row
    whose value is null fails that filter, and so does a payment without status.
    """
    day = F.to_date("ordered_at")
    sliced = orders
    if date_from is not None:
        sliced = sliced.where(day >= F.lit(date_from))
    if date_to is not None:
        sliced = sliced.where(day <= F.lit(date_to))
    if zones is not None:
        sliced = sliced.where(F.col("zone").isin(list(zones)))
    if methods is not None:
        sliced = sliced.where(F.col("method").isin(list(methods)) & F.col("payment_status").isNotNull())
    if statuses is not None:
        sliced = sliced.where(F.col("status").isin(list(statuses)))
    return headline_kpis(sliced)


def orders_by_year(raw_orders: DataFrame) -> DataFrame:
    """Source orders (latest version each, no other cleaning) per year of ordering."""
    latest = latest_per_key(raw_orders.select("order_id", "ordered_at", "updated_at", "landing_run"), "order_id")
    return latest.groupBy(F.year(parse_timestamp("ordered_at")).alias("year")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def orders_by_status(raw_orders: DataFrame) -> DataFrame:
    """Source orders (latest version each) per trimmed, upper-cased status."""
    latest = latest_per_key(raw_orders.select("order_id", "status", "updated_at", "landing_run"), "order_id")
    return latest.groupBy(normalize_code("status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))


def latest_n_orders(raw_orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` orders with the highest ids (latest version each), ascending by id.

    The ids are found first, so that only those orders' versions are compared.
    """
    ids = raw_orders.select("order_id").distinct().orderBy(F.col("order_id").desc()).limit(n)
    versions = raw_orders.select(
        "order_id", "customer_id", "restaurant_id", "status", "total_amount", "updated_at", "landing_run"
    ).join(ids, "order_id", "left_semi")
    return latest_per_key(versions, "order_id").select(
        "order_id", "customer_id", "restaurant_id", normalize_code("status").alias("status"), "total_amount"
    ).orderBy("order_id")


def preview_delivered_orders(orders: DataFrame, reviews: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` delivered orders by id with the rating of their latest review."""
    first = (
        orders.where(F.col("status") == DELIVERED)
        .select("order_id", "ordered_at", "total_amount")
        .orderBy("order_id")
        .limit(n)
    )
    rating = latest_review_per_order(reviews.join(first.select("order_id"), "order_id", "left_semi"))
    return first.join(rating, "order_id", "left").select(
        "order_id", "ordered_at", "total_amount", "rating"
    ).orderBy("order_id")


def restaurant_monthly_scorecard(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per restaurant and month: orders, revenue, cancellation rate, mean minutes and rating."""
    rating = latest_review_per_order(reviews)
    base = orders.where(F.col("ordered_at").isNotNull()).select(
        "order_id", "restaurant_id", month_start("ordered_at").alias("month"), "status",
        "total_amount", "delivery_minutes",
    ).join(rating, "order_id", "left")
    n = F.count(F.lit(1))
    return base.groupBy("restaurant_id", "month").agg(
        n.alias("orders"),
        F.coalesce(F.sum(F.when(~_cancelled(), F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("revenue"),
        _ratio(F.lit(100) * F.count_if(_cancelled()), n).alias("cancellation_rate"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("average_delivery_minutes"),
        F.avg(F.col("rating").cast("double")).alias("average_rating"),
    )


def courier_monthly_performance(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per courier and month: delivered orders, mean delivery minutes and delivery rating."""
    rating = latest_review_per_order(reviews, ("delivery_rating",))
    base = orders.where(
        (F.col("status") == DELIVERED) & F.col("courier_id").isNotNull() & F.col("ordered_at").isNotNull()
    ).select("order_id", "courier_id", month_start("ordered_at").alias("month"), "delivery_minutes")
    j = base.join(rating, "order_id", "left")
    return j.groupBy("courier_id", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.col("delivery_minutes").cast("double")).alias("average_delivery_minutes"),
        F.avg(F.col("delivery_rating").cast("double")).alias("average_delivery_rating"),
    )


def top_menu_items_by_revenue(
    lines: DataFrame, orders: DataFrame, restaurants: DataFrame, n: int = 10
) -> DataFrame:
    """Per restaurant zone, the ``n`` items with the highest line revenue of non-cancelled orders."""
    live = orders.where(~_cancelled()).select("order_id", "restaurant_id")
    zone = restaurants.select("restaurant_id", "zone_id")
    revenue = (
        lines.select("order_id", "item_id", (F.col("unit_price") * F.col("quantity")).alias("amount"))
        .join(live, "order_id", "inner")
        .join(zone, "restaurant_id", "inner")
        .groupBy("zone_id", "item_id")
        .agg(F.sum("amount").cast(MONEY).alias("revenue"))
    )
    top = top_n_per_group(
        revenue,
        ["zone_id"],
        [F.col("revenue").desc(), F.col("item_id").asc()],
        n,
        rank_name="rank",
        spread_by=["item_id"],
    )
    return top.select("zone_id", F.col("rank").cast("int").alias("rank"), "item_id", "revenue")


def approx_distinct_customers_by_month(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month: exact order count and a HyperLogLog++ estimate of distinct customers.

    ``relative_error`` is the sketch's standard error; the default keeps every
    estimate well within 5 % of the exact count.
    """
    base = orders.where(F.col("ordered_at").isNotNull())
    return base.groupBy(month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("distinct_customers"),
    )


def delivery_time_percentiles_by_zone(
    orders: DataFrame, restaurants: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per restaurant zone: deliveries and approximate median and 90th percentile of minutes.

    ``percentile_approx`` returns values of the group with rank error at most
    1/``accuracy`` of the group size.
    """
    base = orders.where((F.col("status") == DELIVERED) & F.col("delivery_minutes").isNotNull()).select(
        "restaurant_id", "delivery_minutes"
    )
    j = base.join(restaurants.select("restaurant_id", "zone_id"), "restaurant_id", "inner")
    q = F.percentile_approx("delivery_minutes", [0.5, 0.9], accuracy)
    agg = j.groupBy("zone_id").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
    return agg.select(
        "zone_id",
        "deliveries",
        F.col("_q")[0].cast("int").alias("p50_minutes"),
        F.col("_q")[1].cast("int").alias("p90_minutes"),
    )


def coupon_usage_by_month(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per coupon code and month: orders that used it, their revenue and discount.

    Codes are compared trimmed and upper-cased (the extract pads and re-cases
    them); orders naming an unknown coupon fall into a null code.
    """
    codes = latest_per_key(coupons.select("coupon_id", "code", "updated_at", "landing_run"), "coupon_id").select(
        "coupon_id", normalize_code("code").alias("code")
    )
    used = orders.where(F.col("coupon_id").isNotNull() & F.col("ordered_at").isNotNull()).select(
        "coupon_id", month_start("ordered_at").alias("month"), "total_amount", "discount"
    )
    return (
        used.join(codes, "coupon_id", "left")
        .groupBy("code", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
            F.sum("discount").cast(MONEY).alias("discount"),
        )
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order cohort that orders again k months later.

    A customer's cohort is the month of their first cleaned order.  Orders are
    first reduced to distinct (customer, month) pairs on the map side, so a
    customer with very many orders costs one row per month.
    """
    active = (
        orders.where(F.col("ordered_at").isNotNull())
        .select("customer_id", month_start("ordered_at").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cohort_size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    offsets = active.join(first, "customer_id").select(
        "cohort_month",
        (F.months_between("month", "cohort_month")).cast("int").alias("months_since"),
    )
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(cohort_size, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_customers",
        (F.col("customers") / F.col("cohort_customers")).alias("retention"),
    )


# What a dashboard can be sliced by; a zone is told apart by its city.
CUBE_DIMENSIONS = {"month": ("month",), "zone": ("zone", "city"), "method": ("method",), "status": ("status",)}


def dashboard_partials(orders: DataFrame) -> DataFrame:
    """Sums and counts per customer and combination of the dashboard's dimensions.

    Partials of different orders can be added up, so a daily load only has to
    append its own to those already stored.  ``orders`` carry ``ordered_at``,
    ``customer_id``, their measures and ``zone``, ``city``, ``method`` and ``status``.
    """
    month = F.trunc(F.to_date("ordered_at"), "month").alias("month")
    return orders.groupBy(month, "zone", "city", "method", "status", "customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.sum("delivery_minutes").alias("minutes"),
        F.count("delivery_minutes").alias("timed"),
        F.sum("rating").cast(MONEY).alias("ratings"),
        F.count("rating").alias("rated"),
    )


def dashboard_cube(partials: DataFrame) -> DataFrame:
    """Figures for every combination of month, zone, method and status, with all subtotals.

    ``summed`` names the dimensions that a row sums over; their columns are null.
    """
    packed = partials.withColumns({f"_{d}": F.struct(*columns) for d, columns in CUBE_DIMENSIONS.items()})
    summed = [F.when(F.grouping(f"_{d}") == 1, d) for d in CUBE_DIMENSIONS]
    cube = packed.cube(*[f"_{d}" for d in CUBE_DIMENSIONS]).agg(
        F.concat_ws(",", *summed).alias("summed"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        _ratio(F.sum("minutes"), F.sum("timed")).alias("average_delivery_minutes"),
        _ratio(F.sum("ratings"), F.sum("rated")).alias("average_rating"),
    )
    columns = [F.col(f"_{d}")[c].alias(c) for d, names in CUBE_DIMENSIONS.items() for c in names]
    return cube.select(
        "summed", *columns, "orders", "customers", "revenue", "average_delivery_minutes", "average_rating"
    )


def report_restatement(orders: DataFrame) -> DataFrame:
    """Each month's figures as its report gave them and as they are known now.

    ``orders`` are all landed rows.  A month is reported after the first run of
    the next one, with the orders as landed by then.  An order's version counts
    in the report of its own month if it was the latest at that run.
    """
    columns = ("ordered_at", "status", "total_amount")
    states = spans(landed_states(orders, None, "order_id", columns), "order_id").where("version.total_amount > 0")
    month = F.trunc(F.to_date(parse_timestamp("version.ordered_at")), "month")
    states = states.select(
        "order_id", "run", "until", month.alias("month"), "version.total_amount",
        (normalize_code("version.status") == "CANCELLED").alias("cancelled"),
    ).where("month is not null")
    report = F.date_format(F.add_months("month", 1), "yyyy/MM/dd'/030000'")
    reported = (F.col("run") <= report) & (F.col("until").isNull() | (report < F.col("until")))
    seen = {"reported": reported, "now": F.col("until").isNull()}

    def figures(when: str) -> list[Column]:
        holds = F.coalesce(F.col(when), F.lit(False))
        sold = F.when(holds & ~F.coalesce("cancelled", F.lit(False)), F.col("total_amount"))
        return [
            F.count_if(holds).alias(f"orders_{when}"),
            F.count_if(holds & F.col("cancelled")).alias(f"cancelled_{when}"),
            F.coalesce(F.sum(sold), F.lit(0)).cast(MONEY).alias(f"revenue_{when}"),
            F.max(holds).alias(f"in_{when}"),
        ]

    per_order = states.withColumns(seen).where("reported or now").groupBy("month", "order_id")
    per_order = per_order.agg(*figures("reported"), *figures("now"))
    names = [f"{figure}_{when}" for figure in ("orders", "cancelled", "revenue") for when in seen]
    totals = [F.sum(n).cast(MONEY if n.startswith("revenue") else "long").alias(n) for n in names]
    return per_order.groupBy("month").agg(
        *totals,
        F.count_if(F.expr("in_now and not in_reported")).alias("late_orders"),
        F.count_if(F.expr("in_reported and not in_now")).alias("withdrawn_orders"),
    )
