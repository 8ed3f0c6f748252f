"""Declared schemas of the twelve source tables of the ordering database.

Each table is described once, as a :class:`TableSpec`: its columns with Spark
types, which are required, length limits of text columns, the key, the
references to other tables, and the column by which new rows are extracted.
The landing CSV reader, the quality checks and the cleaners all read from
these declarations instead of inferring schemas from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType
    required: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    # child column -> parent table (the parent's key has the same name)
    references: dict[str, str] = field(default_factory=dict)
    # key of append-only tables, extracted by a rising high-water mark
    mark_column: str | None = None

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns] + list(AUDIT_COLUMNS) + [LANDING_RUN]

    def schema(self, with_landing_run: bool = True) -> T.StructType:
        fields = [T.StructField(c.name, c.type, True) for c in self.columns]
        fields += [T.StructField(a, T.TimestampNTZType(), True) for a in AUDIT_COLUMNS]
        if with_landing_run:
            fields.append(T.StructField(LANDING_RUN, T.StringType(), True))
        return T.StructType(fields)

    def declared(self) -> list[Column]:
        """Declared columns including the two audit times (both required)."""
        return list(self.columns) + [Column(a, T.TimestampNTZType()) for a in AUDIT_COLUMNS]


AUDIT_COLUMNS = ("created_at", "updated_at")
LANDING_RUN = "landing_run"

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _s(n: int, required: bool = True) -> tuple[T.DataType, bool, int]:
    return (_S, required, n)


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _cols(*items) -> tuple[Column, ...]:
    out = []
    for item in items:
        name, typ = item[0], item[1]
        if isinstance(typ, tuple):
            typ, required, n = typ
            out.append(Column(name, typ, required, n))
        else:
            required = item[2] if len(item) > 2 else True
            out.append(Column(name, typ, required))
    return tuple(out)


# The order-time columns are declared as timestamps, but the extract carries
# them as text; conform_schema and the order cleaner parse them.
ORDER_TIME_COLUMNS = ("ordered_at", "picked_up_at", "delivered_at")

ZONES = TableSpec(
    "zones",
    _cols(
        ("zone_id", _L),
        ("district", _s(100)),
        ("city", _s(100)),
        ("state", _s(2)),
        ("region", _s(50)),
        ("delivery_fee", _dec(6, 2)),
    ),
)
CATEGORIES = TableSpec(
    "categories",
    _cols(("category_id", _L), ("name", _s(80)), ("description", _s(255, False))),
)
COUPONS = TableSpec(
    "coupons",
    _cols(
        ("coupon_id", _L),
        ("code", _s(20)),
        ("description", _s(255, False)),
        ("percent_off", _dec(5, 2), False),
        ("amount_off", _dec(10, 2), False),
        ("starts_on", _D),
        ("ends_on", _D),
        ("is_active", _B),
    ),
)
RESTAURANTS = TableSpec(
    "restaurants",
    _cols(
        ("restaurant_id", _L),
        ("category_id", _L),
        ("zone_id", _L),
        ("trade_name", _s(120)),
        ("legal_name", _s(180, False)),
        ("tax_id", _s(18, False)),
        ("commission_rate", _dec(5, 2)),
        ("status", _s(20)),
    ),
    references={"category_id": "categories", "zone_id": "zones"},
)
MENU_ITEMS = TableSpec(
    "menu_items",
    _cols(
        ("item_id", _L),
        ("restaurant_id", _L),
        ("name", _s(120)),
        ("description", _s(255, False)),
        ("price", _dec(10, 2)),
        ("is_available", _B),
    ),
    references={"restaurant_id": "restaurants"},
)
CUSTOMERS = TableSpec(
    "customers",
    _cols(
        ("customer_id", _L),
        ("name", _s(150)),
        ("email", _s(180)),
        ("phone", _s(20, False)),
        ("tax_id", _s(14, False)),
        ("starts_on", _D),
        ("ends_on", _D, False),
        ("is_active", _B),
    ),
)
ADDRESSES = TableSpec(
    "addresses",
    _cols(
        ("address_id", _L),
        ("customer_id", _L),
        ("street", _s(200)),
        ("number", _s(10, False)),
        ("district", _s(100)),
        ("city", _s(100)),
        ("state", _s(2)),
        ("postcode", _s(10, False)),
        ("unit", _s(100, False)),
        ("is_primary", _B),
        ("starts_on", _D),
        ("ends_on", _D, False),
        ("is_active", _B),
    ),
    references={"customer_id": "customers"},
)
COURIERS = TableSpec(
    "couriers",
    _cols(
        ("courier_id", _L),
        ("zone_id", _L),
        ("name", _s(150)),
        ("tax_id", _s(14, False)),
        ("phone", _s(20, False)),
        ("vehicle", _s(20)),
        ("status", _s(20)),
    ),
    references={"zone_id": "zones"},
)
DELIVERY_ORDERS = TableSpec(
    "delivery_orders",
    _cols(
        ("order_id", _L),
        ("customer_id", _L),
        ("restaurant_id", _L),
        ("courier_id", _L),
        ("coupon_id", _L, False),
        ("ordered_at", _TS),
        ("picked_up_at", _TS, False),
        ("delivered_at", _TS, False),
        ("status", _s(20)),
        ("items_amount", _dec(10, 2)),
        ("delivery_fee", _dec(10, 2)),
        ("discount", _dec(10, 2)),
        ("total_amount", _dec(10, 2)),
        ("delivery_minutes", _I, False),
        ("note", _s(255, False)),
    ),
    references={
        "customer_id": "customers",
        "restaurant_id": "restaurants",
        "courier_id": "couriers",
        "coupon_id": "coupons",
    },
    mark_column="order_id",
)
ORDER_LINES = TableSpec(
    "order_lines",
    _cols(
        ("order_item_id", _L),
        ("order_id", _L),
        ("item_id", _L),
        ("quantity", _I),
        ("unit_price", _dec(10, 2)),
        ("subtotal", _dec(10, 2)),
    ),
    references={"order_id": "delivery_orders", "item_id": "menu_items"},
    mark_column="order_item_id",
)
PAYMENTS = TableSpec(
    "payments",
    _cols(
        ("payment_id", _L),
        ("order_id", _L),
        ("method", _s(20)),
        ("payment_status", _s(20)),
        ("amount", _dec(10, 2)),
        ("paid_at", _TS),
    ),
    references={"order_id": "delivery_orders"},
    mark_column="payment_id",
)
REVIEWS = TableSpec(
    "reviews",
    _cols(
        ("review_id", _L),
        ("order_id", _L),
        ("restaurant_rating", _dec(2, 1), False),
        ("delivery_rating", _dec(2, 1), False),
        ("rating", _dec(2, 1), False),
        ("comment", _s(500, False)),
        ("reviewed_at", _TS),
    ),
    references={"order_id": "delivery_orders"},
    mark_column="review_id",
)

# Parents before children: the order in which a database can load them.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        ZONES,
        CATEGORIES,
        COUPONS,
        RESTAURANTS,
        MENU_ITEMS,
        CUSTOMERS,
        ADDRESSES,
        COURIERS,
        DELIVERY_ORDERS,
        ORDER_LINES,
        PAYMENTS,
        REVIEWS,
    )
}
TABLE_NAMES: list[str] = list(SPECS)

# In the raw extract the order times and the duration are text.
EXTRACT_TEXT_COLUMNS = {"delivery_orders": (*ORDER_TIME_COLUMNS, "delivery_minutes")}


def extract_schema(name: str) -> T.StructType:
    """Schema of a table as the extract delivers it (landing CSV and raw reads)."""
    spec = SPECS[name]
    text_cols = EXTRACT_TEXT_COLUMNS.get(name, ())
    fields = [
        T.StructField(f.name, T.StringType() if f.name in text_cols else f.dataType, True)
        for f in spec.schema().fields
    ]
    return T.StructType(fields)


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in (names or TABLE_NAMES)}
