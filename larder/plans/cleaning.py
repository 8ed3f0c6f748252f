"""Cleaners of the raw delivery extracts (the silver layer).

Every cleaner first keeps the latest landed version of each key (greatest
``updated_at``, then ``landing_run``) and only then filters, so an old active
row never outlives a later deactivation.  Cleaners take and return DataFrames
and keep the input's column order; lineage columns added by the bronze layer
pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import (
    mask_tax_id,
    normalize_code,
    parse_timestamp,
    parse_whole_number,
    title_words,
    whole_minutes_between,
)
from larder.operators import distinct_rows, latest_per_key
from larder.operators.dedup import RECENCY
from larder.sources.tables import ORDER_TIME_COLUMNS, SPECS, extract_schema

DELIVERED = "DELIVERED"
CANCELLED = "CANCELLED"
ORDER_STATUSES = ("DELIVERED", "CANCELLED", "IN_TRANSIT", "PREPARING")


def _replace(df: DataFrame, **exprs) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def latest(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Latest version per key of a source table.

    The latest version is found by comparing whole packed rows, which hides from
    Spark which columns are used later.  Give ``columns`` to read only those,
    the key and the recency columns.
    """
    key = SPECS[table].key
    if columns is not None:
        wanted = {key, *RECENCY, *columns}
        df = df.select(*[c for c in df.columns if c in wanted])
    return latest_per_key(df, key)


def conform_orders(df: DataFrame) -> DataFrame:
    """Give the order extract its declared types; unreadable values become null.

    The three order times become timestamps and the duration an int; nothing
    else changes and no row is dropped.
    """
    exprs = {c: parse_timestamp(c) for c in ORDER_TIME_COLUMNS}
    exprs["delivery_minutes"] = parse_whole_number("delivery_minutes")
    return _replace(df, **exprs)


# Amounts that the source sets to zero when none is given.
ORDER_AMOUNTS = ("items_amount", "delivery_fee", "discount", "total_amount")


def conform_schema(df: DataFrame) -> DataFrame:
    """The order extract with every declared column, typed and in declared order.

    A column missing from the extract gets the source's default: zero for
    amounts, null for everything else.  Columns that are not declared are left out.
    """
    declared = extract_schema("delivery_orders")
    full = df.select(
        *[
            F.col(c.name) if c.name in df.columns
            else F.lit(0 if c.name in ORDER_AMOUNTS else None).cast(c.dataType).alias(c.name)
            for c in declared
        ]
    )
    return conform_orders(full)


def conform_layouts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Order extracts of several layouts as one table; columns are matched by name."""
    return reduce(DataFrame.unionByName, [conform_schema(df) for df in extracts.values()])


def layout_differences(spark: SparkSession, extracts: dict[str, DataFrame]) -> DataFrame:
    """Per extract layout, the declared columns it lacks and the undeclared ones it has."""
    declared = extract_schema("delivery_orders").names
    rows = [
        (name, [c for c in declared if c not in df.columns], [c for c in df.columns if c not in declared])
        for name, df in extracts.items()
    ]
    return spark.createDataFrame(rows, "layout string, missing array<string>, undeclared array<string>")


def fill_delivery_minutes(df: DataFrame) -> DataFrame:
    """Fill a missing duration of a delivered order from its order and delivery times."""
    filled = F.coalesce(
        F.col("delivery_minutes"),
        F.when(
            F.col("status") == DELIVERED,
            whole_minutes_between("ordered_at", "delivered_at"),
        ),
    )
    return _replace(df, delivery_minutes=filled)


# Which latest versions stay; tables not named here keep all.
KEPT: dict[str, Callable[[], Column]] = {
    "delivery_orders": lambda: F.col("total_amount") > 0,
    "customers": lambda: F.col("is_active"),
    "restaurants": lambda: normalize_code("status") == "ACTIVE",
    "payments": lambda: F.col("amount") > 0,
}


def is_kept(table: str) -> Column:
    """Whether a latest version of ``table`` stays, judged on its landed values."""
    return F.coalesce(KEPT[table](), F.lit(False)) if table in KEPT else F.lit(True)


def tidy(df: DataFrame, table: str) -> DataFrame:
    """Every row of ``df`` with the values that the table's cleaner gives it; none is dropped."""
    if table == "delivery_orders":
        return fill_delivery_minutes(conform_orders(_replace(df, status=normalize_code("status"))))
    if table == "customers":
        return _replace(df, name=F.trim("name"), email=F.lower(F.trim("email")), tax_id=mask_tax_id("tax_id"))
    if table == "restaurants":
        return _replace(df, status=normalize_code("status"), trade_name=F.trim("trade_name"))
    if table == "addresses":
        return _replace(df, city=title_words("city"), district=title_words("district"), street=F.trim("street"))
    if table == "payments":
        return _replace(df, method=normalize_code("method"), payment_status=normalize_code("payment_status"))
    if table == "couriers":
        return _replace(df, tax_id=mask_tax_id("tax_id"))
    return df


def _clean(df: DataFrame, table: str) -> DataFrame:
    if table == "delivery_orders":
        # Order times land as text; with their types, rows are smaller when they move to their key.
        return latest(tidy(df, table), table).where(KEPT[table]())
    found = latest(df, table)
    return tidy(found.where(KEPT[table]()) if table in KEPT else found, table)


def clean_orders(df: DataFrame) -> DataFrame:
    """Latest version per order, positive totals only, typed times, filled durations."""
    return _clean(df, "delivery_orders")


def clean_customers(df: DataFrame) -> DataFrame:
    """Latest version per customer, active only, trimmed name, normalised email, masked tax id."""
    return _clean(df, "customers")


def clean_restaurants(df: DataFrame) -> DataFrame:
    """Latest version per restaurant, normalised status, active only, trimmed trade name."""
    return _clean(df, "restaurants")


def clean_addresses(df: DataFrame) -> DataFrame:
    """Latest version per address with title-cased city and district and trimmed street."""
    return _clean(df, "addresses")


def clean_payments(df: DataFrame) -> DataFrame:
    """Latest version per payment, positive amounts only, normalised method and status."""
    return _clean(df, "payments")


def clean_couriers(df: DataFrame) -> DataFrame:
    """Latest version per courier with the tax id masked; inactive couriers stay."""
    return _clean(df, "couriers")


def clean_order_lines(df: DataFrame) -> DataFrame:
    """Latest version per order line; no value changes and nothing is filtered."""
    return latest(df, "order_lines")


def clean_reviews(df: DataFrame) -> DataFrame:
    """Latest version per review; ratings and comments are kept as they are."""
    return latest(df, "reviews")


def _latest_of(table: str) -> Callable[[DataFrame], DataFrame]:
    def clean(df: DataFrame) -> DataFrame:
        return latest(df, table)

    clean.__name__ = f"clean_{table}"
    clean.__doc__ = f"Latest version per key of {table}; no filter."
    return clean


# Cleaner of every source table, used by the silver load.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "zones": _latest_of("zones"),
    "categories": _latest_of("categories"),
    "coupons": _latest_of("coupons"),
    "restaurants": clean_restaurants,
    "menu_items": _latest_of("menu_items"),
    "customers": clean_customers,
    "addresses": clean_addresses,
    "couriers": clean_couriers,
    "delivery_orders": clean_orders,
    "order_lines": clean_order_lines,
    "payments": clean_payments,
    "reviews": clean_reviews,
}


# Columns that decide which rows a cleaner keeps.
FILTERED_BY = {
    "delivery_orders": ("total_amount",),
    "customers": ("is_active",),
    "restaurants": ("status",),
    "payments": ("amount",),
}
# Columns that a missing delivery duration is computed from.
DURATION_FROM = ("status", "ordered_at", "delivered_at")


def clean(df: DataFrame, table: str, columns: Iterable[str] = ()) -> DataFrame:
    """Cleaned rows of a source table; with ``columns``, only its key and those are read and returned."""
    columns = set(columns)
    if not columns:
        return CLEANERS[table](df)
    read = {SPECS[table].key, *RECENCY, *columns, *FILTERED_BY.get(table, ())}
    if "delivery_minutes" in columns:
        read.update(DURATION_FROM)
    cleaned = CLEANERS[table](df.select(*[c for c in df.columns if c in read]))
    return cleaned.select(*[c for c in df.columns if c in columns or c == SPECS[table].key])


def dedup_identical_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every business column, keeping the smallest landing run."""
    return distinct_rows(df, ignore=("landing_run",), keep="min")


# Columns that tell who a customer is or where they live.
PERSONAL = {
    "customers": ("name", "email", "phone", "tax_id"),
    "addresses": ("street", "number", "postcode", "unit"),
}


def departed_customers(customers: DataFrame) -> DataFrame:
    """Ids of the customers that are inactive in their latest version."""
    return latest(customers, "customers", ("is_active",)).where(~F.col("is_active")).select("customer_id")


def erase_personal_data(df: DataFrame, table: str, customers: DataFrame) -> DataFrame:
    """``df`` with the personal columns of the given customers emptied, in every landed row.

    Rows, their number and all other columns stay as they are.
    """
    marked = df.join(customers.select("customer_id", F.lit(True).alias("_erase")), "customer_id", "left")
    emptied = {c: F.when(F.col("_erase").isNull(), F.col(c)) for c in PERSONAL[table]}
    return marked.select(*[emptied[c].alias(c) if c in emptied else F.col(c) for c in df.columns])
