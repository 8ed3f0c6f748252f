"""Full and incremental builds of the order star as DataFrames (no storage).

``full_star`` builds the calendar, four dimensions and the fact from one
warehouse.  ``incremental_star`` applies a later warehouse to an earlier star:
history merges for customer and restaurant, key-preserving extension for
courier and payment, and facts appended for orders the earlier fact does not
hold, keyed after its highest order key.  Earlier facts are never revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.operators.keys import key_offset
from larder.plans import dimensions, facts

STAR_TABLES = ("dim_date", "dim_customer", "dim_restaurant", "dim_courier", "dim_payment", "fact_orders")


def full_dimensions(w) -> dict[str, DataFrame]:
    return {
        "dim_date": w.dim_date(),
        "dim_customer": w.dim_customer(),
        "dim_restaurant": w.dim_restaurant(),
        "dim_courier": w.dim_courier(),
        "dim_payment": w.dim_payment(),
    }


def full_star(w) -> dict[str, DataFrame]:
    return full_dimensions(w) | {"fact_orders": w.fact()}


def merged_dimensions(prev: dict[str, DataFrame], w) -> dict[str, DataFrame]:
    """Dimensions after applying ``w``."""
    t = w.load_date
    couriers = w.clean("couriers", *dimensions.COURIER_COLUMNS)
    payments = w.clean("payments", "method", "payment_status")
    return {
        "dim_date": prev["dim_date"],
        "dim_customer": dimensions.dim_customer_merge(prev["dim_customer"], w.customer_source(), t),
        "dim_restaurant": dimensions.dim_restaurant_merge(prev["dim_restaurant"], w.restaurant_source(), t),
        "dim_courier": dimensions.extend_dim_courier(prev["dim_courier"], couriers, w.raw("zones")),
        "dim_payment": dimensions.extend_dim_payment(prev["dim_payment"], payments),
    }


def new_orders(prev_fact: DataFrame, w) -> DataFrame:
    """Cleaned orders that ``prev_fact`` does not hold yet."""
    orders = w.clean("delivery_orders", *facts.ORDER_COLUMNS)
    return orders.join(prev_fact.select("order_id"), "order_id", "left_anti")


def new_fact_rows(prev_fact: DataFrame, dims: dict[str, DataFrame], w) -> DataFrame:
    """Fact rows, keyed after ``prev_fact``, for orders it does not hold yet.

    ``prev_fact`` needs its order ids and order keys only.
    """
    orders = facts.number_orders(new_orders(prev_fact, w), start=key_offset(prev_fact, "order_key"))
    return w.fact_rows(orders, dims)


def incremental_star(prev: dict[str, DataFrame], w) -> dict[str, DataFrame]:
    dims = merged_dimensions(prev, w)
    dims["fact_orders"] = new_fact_rows(prev["fact_orders"], dims, w)
    return dims
