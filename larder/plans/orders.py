"""Order-level derivations: totals from lines, keyed patches and derived payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import update_by_key
from larder.plans.cleaning import CANCELLED

MONEY = "decimal(20,2)"
# Payment methods a derived payment can take.
PAYMENT_METHODS = ("PIX", "CARD", "CASH")


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Item amount (sum of price x quantity) and total after fee and discount, per order.

    Lines are summed per order before they meet the orders, so the shuffle
    carries one partial sum per order and task.  Only orders with at least one
    line appear; lines of unknown orders are ignored.  Exact decimals.
    """
    items = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).cast(MONEY).alias("items_amount")
    )
    j = orders.select("order_id", "delivery_fee", "discount").join(items, "order_id", "inner")
    total = F.greatest(
        F.lit(0).cast(MONEY), (F.col("items_amount") + F.col("delivery_fee") - F.col("discount")).cast(MONEY)
    )
    return j.select("order_id", "items_amount", total.cast(MONEY).alias("total_amount"))


def patch_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with item amount and total replaced by those computed from their lines."""
    target = orders.select(
        "order_id", F.col("items_amount").cast(MONEY), F.col("total_amount").cast(MONEY)
    )
    changes = order_totals(orders, lines)
    return update_by_key(target, changes, "order_id", ["items_amount", "total_amount"], flag="updated")


def derive_payments(orders: DataFrame, methods=PAYMENT_METHODS) -> DataFrame:
    """One payment per order: the order total, paid at order time, refunded if cancelled.

    The method is spread over ``methods`` by a hash of the order id, so it is
    stable across runs.
    """
    names = F.array(*[F.lit(m) for m in methods])
    method = F.element_at(names, (F.pmod(F.xxhash64("order_id"), F.lit(len(methods))) + 1).cast("int"))
    status = F.when(F.col("status") == CANCELLED, "REFUNDED").otherwise("APPROVED")
    return orders.select(
        "order_id",
        method.alias("method"),
        status.alias("payment_status"),
        F.col("total_amount").alias("amount"),
        F.col("ordered_at").alias("paid_at"),
    )
