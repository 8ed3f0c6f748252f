"""The order fact: one row per cleaned order with dimension keys and measures.

Per-order lookups (latest payment, latest review) are aggregations keyed by
``order_id`` and are joined to the orders on that key.  Dimension keys come
from left joins on natural keys; adaptive execution picks broadcast or
shuffle joins by measured size and splits skewed keys (one restaurant takes a
large share of all orders).  The calendar key is computed from the order date
and checked against the calendar bounds instead of joining the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import yyyymmdd
from larder.operators import number_rows, pick_per_key
from larder.plans.dimensions import CALENDAR_END, CALENDAR_START

FACT_COLUMNS = [
    "order_key",
    "order_id",
    "date_key",
    "customer_key",
    "restaurant_key",
    "courier_key",
    "payment_key",
    "items_amount",
    "delivery_fee",
    "discount",
    "total_amount",
    "delivery_minutes",
    "status",
    "rating",
]

# Columns that the fact reads of each cleaned table.
ORDER_COLUMNS = (
    "customer_id", "restaurant_id", "courier_id", "ordered_at", "items_amount", "delivery_fee", "discount",
    "total_amount", "delivery_minutes", "status",
)
PAYMENT_COLUMNS = ("order_id", "method", "payment_status")
REVIEW_COLUMNS = ("order_id", "rating")

CHECKPOINT_PROCESS = "fact_orders"
DEFAULT_MARK = (dt.date(2020, 1, 1), 0)


def latest_payment_per_order(payments: DataFrame) -> DataFrame:
    """Method and status of each order's payment with the greatest payment id."""
    return pick_per_key(payments, ["order_id"], ["payment_id"], ["method", "payment_status"])


def latest_review_per_order(reviews: DataFrame, columns=("rating",)) -> DataFrame:
    """Ratings of each order's review with the greatest review id."""
    return pick_per_key(reviews, ["order_id"], ["review_id"], list(columns))


def calendar_key(ts_col: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    d = F.to_date(F.col(ts_col))
    return F.when(d.between(F.lit(start), F.lit(end)), yyyymmdd(d))


def fact_rows(
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    dim_customer: DataFrame,
    dim_restaurant: DataFrame,
    dim_courier: DataFrame,
    dim_payment: DataFrame,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """One fact row per order of ``orders`` (cleaned), with ``order_key`` if the orders carry it."""
    pay = latest_payment_per_order(payments)
    rev = latest_review_per_order(reviews)
    cust = dim_customer.where("is_current").select("customer_id", "customer_key")
    rest = dim_restaurant.where("is_current").select("restaurant_id", "restaurant_key")
    cour = dim_courier.select("courier_id", "courier_key")
    pkeys = dim_payment.select(
        F.col("method").alias("_m"), F.col("payment_status").alias("_ps"), "payment_key"
    )
    numbered = [c for c in ("order_key",) if c in orders.columns]
    base = orders.select(
        *numbered,
        "order_id",
        "customer_id",
        "restaurant_id",
        "courier_id",
        calendar_key("ordered_at", *calendar).alias("date_key"),
        "items_amount",
        "delivery_fee",
        "discount",
        "total_amount",
        "delivery_minutes",
        "status",
    )
    j = (
        base.join(pay, "order_id", "left")
        .join(rev, "order_id", "left")
        .join(pkeys, (F.col("method") == F.col("_m")) & (F.col("payment_status") == F.col("_ps")), "left")
        .join(cust, "customer_id", "left")
        .join(rest, "restaurant_id", "left")
        .join(cour, "courier_id", "left")
    )
    return j.select(*numbered, *[c for c in FACT_COLUMNS if c != "order_key"])


def number_orders(orders: DataFrame, start=0) -> DataFrame:
    """``orders`` with the fact's ``order_key``, start + 1..N by order id.

    Orders are numbered before the fact's lookups, which never drop or repeat
    one, so that counting them does not need the joins.
    """
    return number_rows(orders, ["order_id"], "order_key", start=start)


def fact_checkpoint(batch: DataFrame, process: str = CHECKPOINT_PROCESS, saved_at=None) -> DataFrame:
    """Mark of a loaded batch of cleaned orders: greatest order date and greatest id.

    The two maxima are independent.  ``saved_at`` defaults to the current time.
    An empty batch gives no row.
    """
    stamp = F.current_timestamp() if saved_at is None else F.lit(saved_at).cast("timestamp")
    agg = batch.agg(
        F.max(F.to_date("ordered_at")).alias("last_date"),
        F.max("order_id").alias("last_id"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).select(
        F.lit(process).alias("process"), "last_date", F.col("last_id").cast("long"), stamp.alias("updated_at")
    )


def filter_after_mark(orders: DataFrame, last_date, last_id: int) -> DataFrame:
    """Orders dated after the mark date, or on it with a higher id.

    Orders without a date, and late orders dated before the mark, are dropped
    by this predicate; loads that must not lose late rows use an anti join on
    the order id instead.
    """
    d = F.to_date("ordered_at")
    mark = F.lit(last_date).cast("date")
    return orders.where((d > mark) | ((d == mark) & (F.col("order_id") > F.lit(last_id))))


# What a fact says about its order, beside its keys.
COMPARED = (
    "date_key", "status", "items_amount", "delivery_fee", "discount", "total_amount", "delivery_minutes", "rating",
)


def reconcile(held: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Orders that a loaded fact misses, holds with old values, or holds though a reload has them no more.

    Both sides carry ``order_id`` and the ``COMPARED`` columns.  ``total_change`` is
    what a reload would add to the sum of order totals.
    """
    old = held.select("order_id", F.struct(*COMPARED).alias("old"))
    new = reloaded.select("order_id", F.struct(*COMPARED).alias("new"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(COMPARED)]
    none = F.array().cast("array<string>")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    amounts = [F.coalesce(F.col(f"{side}.total_amount"), F.lit(0)).cast("decimal(20,2)") for side in ("new", "old")]
    return (
        old.join(new, "order_id", "full")
        .select(
            "order_id",
            F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "gone").otherwise("stale").alias("kind"),
            F.when(in_both, F.array_compact(F.array(*differs))).otherwise(none).alias("changed_columns"),
            (amounts[0] - amounts[1]).cast("decimal(20,2)").alias("total_change"),
        )
        .where((F.col("kind") != "stale") | (F.size("changed_columns") > 0))
    )
