"""Dimensions of the order star: calendar, customer, restaurant, courier, payment.

Customer and restaurant keep type-2 history (see ``larder.operators.scd2``);
courier and payment are rebuilt without history but keep existing keys when
extended.  Lookups of fixed-size tables (zones, categories) are plain left
joins: adaptive execution turns them into broadcast joins after measuring
them, and falls back to a shuffle join if they ever grow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import yyyymmdd
from larder.operators import continue_keys, number_rows, pick_per_key, scd2_initial, scd2_merge
from larder.operators.dedup import RECENCY, latest_per_key
from larder.operators.keys import key_offset

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)
# Weekday names indexed Monday=0 .. Sunday=6.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

CUSTOMER_TRACKED = ("city", "state", "district")
COURIER_COLUMNS = ("name", "vehicle", "zone_id")
RESTAURANT_TRACKED = ("commission_rate", "category", "zone", "city")


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    weekday_names=WEEKDAY_NAMES,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed ``yyyyMMdd``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    names = F.array(*[F.lit(n) for n in weekday_names])
    weekday = F.weekday("date")  # Monday = 0
    return days.select(
        yyyymmdd("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.element_at(names, weekday + 1).alias("weekday_name"),
        F.quarter("date").alias("quarter"),
        (weekday >= 5).alias("is_weekend"),
    )


def customer_primary_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Cleaned customers with the city, state and district of their primary address.

    Only primary addresses count, active or not; among several the one with the
    greatest ``starts_on``, then ``address_id`` wins.  Customers without one
    keep null values; rows never multiply.
    """
    primary = pick_per_key(
        addresses.where(F.col("is_primary")),
        ["customer_id"],
        ["starts_on", "address_id"],
        ["city", "state", "district"],
    )
    return customers.select("customer_id", "name").join(primary, "customer_id", "left").select(
        "customer_id", "name", "city", "state", "district"
    )


def latest_lookup(df: DataFrame, key: str, **renames: str) -> DataFrame:
    """Latest version per key of a small lookup, with columns renamed ``new=old``."""
    latest = latest_per_key(df.select(key, *renames.values(), *RECENCY), key)
    return latest.select(key, *[F.col(old).alias(new) for new, old in renames.items()])


def restaurant_category_zone(restaurants: DataFrame, categories: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned restaurants flattened with category name and zone district and city."""
    cats = latest_lookup(categories, "category_id", category="name")
    zs = latest_lookup(zones, "zone_id", zone="district", city="city")
    return (
        restaurants.select("restaurant_id", "trade_name", "category_id", "zone_id", "commission_rate")
        .join(cats, "category_id", "left")
        .join(zs, "zone_id", "left")
        .select("restaurant_id", "trade_name", "category", "zone", "city", "commission_rate")
    )


def dim_customer_initial(source: DataFrame, load_date) -> DataFrame:
    return scd2_initial(source, ["customer_id"], "customer_key", load_date)


def dim_customer_merge(dim: DataFrame, source: DataFrame, load_date) -> DataFrame:
    return scd2_merge(dim, source, ["customer_id"], CUSTOMER_TRACKED, "customer_key", load_date)


def dim_restaurant_initial(source: DataFrame, load_date) -> DataFrame:
    return scd2_initial(source, ["restaurant_id"], "restaurant_key", load_date)


def dim_restaurant_merge(dim: DataFrame, source: DataFrame, load_date) -> DataFrame:
    return scd2_merge(dim, source, ["restaurant_id"], RESTAURANT_TRACKED, "restaurant_key", load_date)


def courier_members(couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Every cleaned courier with the district of its zone."""
    zs = latest_lookup(zones, "zone_id", zone="district")
    return couriers.select("courier_id", "name", "vehicle", "zone_id").join(zs, "zone_id", "left").select(
        "courier_id", "name", "vehicle", "zone"
    )


def dim_courier(couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Courier dimension without history, keyed 1..N by courier id."""
    members = courier_members(couriers, zones)
    return number_rows(members, ["courier_id"], "courier_key").select(
        "courier_key", "courier_id", "name", "vehicle", "zone"
    )


def extend_dim_courier(dim: DataFrame, couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Refresh courier attributes; existing couriers keep keys, new ones continue."""
    members = courier_members(couriers, zones)
    known = members.join(dim.select("courier_id", "courier_key"), "courier_id", "inner")
    fresh = members.join(dim.select("courier_id"), "courier_id", "left_anti")
    # Couriers no longer in the source keep their row so old facts still resolve.
    gone = dim.join(members.select("courier_id"), "courier_id", "left_anti")
    cols = ["courier_key", "courier_id", "name", "vehicle", "zone"]
    added = continue_keys(dim, fresh, ["courier_id"], "courier_key")
    return gone.select(cols).unionByName(known.select(cols)).unionByName(added.select(cols))


def payment_pairs(payments: DataFrame) -> DataFrame:
    return payments.select("method", "payment_status").distinct()


def dim_payment(payments: DataFrame) -> DataFrame:
    """Observed (method, status) pairs of cleaned payments, keyed in code-point order."""
    return number_rows(payment_pairs(payments), ["method", "payment_status"], "payment_key").select(
        "payment_key", "method", "payment_status"
    )


def extend_dim_payment(dim: DataFrame, payments: DataFrame) -> DataFrame:
    """Add newly observed pairs after the highest key; existing pairs keep theirs."""
    pairs = payment_pairs(payments)
    cond = [pairs[c].eqNullSafe(dim[c]) for c in ("method", "payment_status")]
    fresh = pairs.join(dim, cond[0] & cond[1], "left_anti")
    added = number_rows(
        fresh, ["method", "payment_status"], "payment_key", start=key_offset(dim, "payment_key")
    )
    cols = ["payment_key", "method", "payment_status"]
    return dim.select(cols).unionByName(added.select(cols))
