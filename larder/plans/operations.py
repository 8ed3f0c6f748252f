"""Reports for running the business: settlements, payments, kitchens, couriers and combos.

All take cleaned tables (see ``larder.plans.cleaning``) unless they say
otherwise, and stay correct when rows land more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import month_start
from larder.operators import pick_per_key
from larder.operators.dedup import RECENCY
from larder.plans.cleaning import CANCELLED, DELIVERED
from larder.plans.dimensions import latest_lookup
from larder.plans.metrics import MONEY
from larder.session import materialize

END_OF_TIME = dt.date(9999, 12, 31)


def restaurant_settlement(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per restaurant and month: delivered orders, their item value, commission and payout.

    The commission rate is the one in force when the order was placed, so a later
    rate change never alters an earlier statement; orders older than every
    landed rate take the first.  ``restaurants`` is the raw table, with all its
    versions.  Commission is rounded to cents per order, halves away from zero.
    """
    rates = pick_per_key(
        restaurants.select("restaurant_id", "commission_rate", *RECENCY),
        ["restaurant_id", "updated_at"],
        ["landing_run"],
        ["commission_rate"],
    )
    by_time = Window.partitionBy("restaurant_id").orderBy("updated_at")
    in_force = rates.select(
        "restaurant_id",
        "commission_rate",
        F.when(F.row_number().over(by_time) > 1, F.col("updated_at")).alias("since"),
        F.lead("updated_at").over(by_time).alias("until"),
    )
    placed = orders.where((F.col("status") == DELIVERED) & F.col("ordered_at").isNotNull()).select(
        "restaurant_id", "ordered_at", "items_amount"
    )
    charged = placed.join(in_force, "restaurant_id").where(
        (F.col("since").isNull() | (F.col("ordered_at") >= F.col("since")))
        & (F.col("until").isNull() | (F.col("ordered_at") < F.col("until")))
    )
    fee = F.round(F.col("items_amount") * F.col("commission_rate") * F.lit("0.01").cast("decimal(3,2)"), 2)
    return (
        charged.select("restaurant_id", month_start("ordered_at").alias("month"), "items_amount", fee.alias("fee"))
        .groupBy("restaurant_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items_amount").cast(MONEY).alias("items_amount"),
            F.sum("fee").cast(MONEY).alias("commission"),
        )
        .withColumn("payout", (F.col("items_amount") - F.col("commission")).cast(MONEY))
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments are missing, repeated, in the wrong state or of the wrong amount.

    ``finding`` is the first that applies; orders paid once, in the right state
    and to the cent are left out.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum"), F.max("payment_status").alias("state")
    )
    due = orders.select("order_id", "status", F.col("total_amount").alias("order_total"), F.lit(True).alias("known"))
    right_state = F.when(F.col("status") == CANCELLED, "REFUNDED").otherwise("APPROVED")
    finding = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("n").isNull(), "no_payment")
        .when(F.col("n") > 1, "several_payments")
        .when(~F.col("state").eqNullSafe(right_state), "wrong_status")
        .when(~F.col("sum").eqNullSafe(F.col("order_total")), "wrong_amount")
    )
    return (
        due.join(paid, "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            "order_total",
            F.coalesce("n", F.lit(0)).cast("long").alias("payments"),
            F.coalesce("sum", F.lit(0)).cast(MONEY).alias("paid"),
        )
        .where(F.col("finding").isNotNull())
    )


def _hour(time: Column) -> Column:
    """Hours since 1970 of a time without zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, time) / F.lit(3_600_000_000)).cast("int")


def _hour_start(hour: Column) -> Column:
    return F.timestamp_add("HOUR", hour, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def restaurant_peak_load(orders: DataFrame) -> DataFrame:
    """Per restaurant and day, the most orders waiting for pickup at once and when that was first so.

    An order waits from ``ordered_at`` until just before ``picked_up_at``.  Waits
    are cut at full hours and each hour is swept by itself, so that the day of
    a very busy restaurant is not one task's work.
    """
    waiting = orders.where(F.col("picked_up_at") > F.col("ordered_at"))
    last_instant = F.col("picked_up_at") - F.expr("INTERVAL '0.000001' SECOND")
    cut = waiting.select(
        "restaurant_id",
        "ordered_at",
        "picked_up_at",
        F.explode(F.sequence(_hour(F.col("ordered_at")), _hour(last_instant))).alias("hour"),
    )
    changes = (
        cut.select(
            "restaurant_id",
            "hour",
            F.inline(
                F.array(
                    F.struct(F.greatest("ordered_at", _hour_start(F.col("hour"))).alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("picked_up_at").alias("at"), F.lit(-1).alias("change")),
                )
            ),
        )
        # A pickup after the hour's end changes nothing within it.
        .where(F.col("at") < _hour_start(F.col("hour") + 1))
        .groupBy("restaurant_id", "hour", "at")
        .agg(F.sum("change").alias("change"))
    )
    sweep = Window.partitionBy("restaurant_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.select("restaurant_id", "at", F.sum("change").over(sweep).alias("orders"))
    # The greatest number first, then the earliest instant.
    best = F.min(F.struct((-F.col("orders")).alias("fewer"), "at"))
    return (
        counted.where(F.col("orders") > 0)
        .groupBy("restaurant_id", F.to_date("at").alias("date"))
        .agg(best.alias("best"))
        .select(
            "restaurant_id",
            "date",
            (-F.col("best.fewer")).cast("long").alias("peak_orders"),
            F.col("best.at").alias("peak_at"),
        )
    )


def courier_zone_history(couriers: DataFrame, zones: DataFrame, orders: DataFrame) -> DataFrame:
    """Versions of each courier by zone, with the deliveries made while each was in force.

    ``couriers`` and ``zones`` are the raw tables.  The last row of a day counts;
    a version opens when the zone differs from the day before, also on a return
    to an earlier zone.  Deliveries before the first version count with it.
    """
    daily = pick_per_key(
        couriers.select("courier_id", "zone_id", *RECENCY).withColumn("day", F.to_date("updated_at")),
        ["courier_id", "day"],
        list(RECENCY),
        ["zone_id"],
    )
    by_day = Window.partitionBy("courier_id").orderBy("day")
    first = F.row_number().over(by_day) == 1
    moved = ~F.col("zone_id").eqNullSafe(F.lag("zone_id").over(by_day))
    opened = daily.withColumn("first", first).withColumn("moved", moved).where("first OR moved")
    until = F.lead("day").over(by_day)
    versions = opened.select(
        "courier_id",
        "zone_id",
        "first",
        F.col("day").alias("valid_from"),
        F.coalesce(until, F.lit(END_OF_TIME)).alias("valid_to"),
        until.isNull().alias("is_current"),
    )
    delivered = (
        orders.where((F.col("status") == DELIVERED) & F.col("delivered_at").isNotNull())
        .groupBy("courier_id", F.to_date("delivered_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    key = ["courier_id", "valid_from"]
    credited = (
        delivered.join(versions.select(*key, "valid_to", "first"), "courier_id")
        .where((F.col("first") | (F.col("day") >= F.col("valid_from"))) & (F.col("day") < F.col("valid_to")))
        .groupBy(*key)
        .agg(F.sum("n").alias("deliveries"))
    )
    return (
        versions.join(credited, key, "left")
        .join(latest_lookup(zones, "zone_id", zone="district"), "zone_id", "left")
        .select(
            "courier_id", "zone_id", "zone", "valid_from", "valid_to", "is_current",
            F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        )
    )


def items_bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs of items found in the same order, with how far that exceeds chance (``lift``).

    Cancelled orders and lines without quantity do not count; an order counts
    an item once.  Pairs are formed within one order only, so a popular item
    costs no more than its orders.
    """
    live = orders.where(F.col("status") != CANCELLED).select("order_id")
    # Five parts of the result read the baskets.
    baskets = materialize(
        lines.where(F.col("quantity") > 0).join(live, "order_id", "left_semi").select("order_id", "item_id").distinct()
    )
    others = baskets.select("order_id", F.col("item_id").alias("other_item_id"))
    pairs = (
        baskets.join(others, "order_id")
        .where(F.col("item_id") < F.col("other_item_id"))
        .groupBy("item_id", "other_item_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    other_sold = sold.select(F.col("item_id").alias("other_item_id"), F.col("item_orders").alias("other_item_orders"))
    all_orders = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    chance = F.col("item_orders").cast("double") * F.col("other_item_orders")
    return (
        pairs.join(sold, "item_id")
        .join(other_sold, "other_item_id")
        .select(
            "item_id", "other_item_id", "orders_together", "item_orders", "other_item_orders",
            (F.col("orders_together").cast("double") * all_orders / chance).alias("lift"),
        )
    )
