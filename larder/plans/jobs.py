"""Ready-to-run jobs over a folder of raw source tables.

Each job takes a SparkSession and the folder holding the twelve raw tables
(``<root>/<table>.parquet``) and returns a DataFrame; nothing is collected.
They compose the domain plans in ``larder.plans`` with fixed, documented
parameters (the load date of the star, the calendar bounds, KPI slices).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans import cleaning, dimensions, facts, metrics, operations, star
from larder.sources.tables import SPECS, read_source

# Load date of the star built by the full load.
LOAD_DATE = dt.date(2026, 6, 11)


class Warehouse:
    """Lazily built cleaned tables and star of one set of raw tables, shared by jobs.

    ``read`` returns a raw table by name; ``Warehouse.at`` reads them from a
    folder of ``<table>.parquet`` files.
    """

    def __init__(
        self, spark: SparkSession, read, load_date: dt.date = LOAD_DATE, keep=None, cleaned: bool = False
    ):
        self.spark = spark
        self._read = read
        self.load_date = load_date
        # True when ``read`` already returns cleaned (silver) tables.
        self.cleaned = cleaned
        # How built dimensions are kept when they are read many times (for
        # example ``larder.session.materialize``); by default they stay lazy.
        self._keep = keep or (lambda df: df)
        self._cache: dict = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str, load_date: dt.date = LOAD_DATE) -> "Warehouse":
        return cls(spark, lambda name: read_source(spark, root, name), load_date)

    def raw(self, name: str) -> DataFrame:
        return self._read(name)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def clean(self, name: str, *columns: str) -> DataFrame:
        """A cleaned table; with ``columns``, its key and those only, and only they are read."""
        if self.cleaned:
            return self.raw(name).select(*dict.fromkeys([SPECS[name].key, *columns])) if columns else self.raw(name)
        return self._memo(("clean", name, columns), lambda: cleaning.clean(self.raw(name), name, columns))

    def customer_source(self) -> DataFrame:
        return dimensions.customer_primary_address(
            self.clean("customers", "name"),
            self.clean("addresses", "customer_id", "is_primary", "starts_on", "city", "state", "district"),
        )

    def restaurant_source(self) -> DataFrame:
        return dimensions.restaurant_category_zone(
            self.clean("restaurants", "trade_name", "category_id", "zone_id", "commission_rate"),
            self.raw("categories"),
            self.raw("zones"),
        )

    def dim_date(self) -> DataFrame:
        return self._memo("dim_date", lambda: dimensions.dim_date(self.spark))

    def dim_customer(self) -> DataFrame:
        return self._memo(
            "dim_customer",
            lambda: self._keep(dimensions.dim_customer_initial(self.customer_source(), self.load_date)),
        )

    def dim_restaurant(self) -> DataFrame:
        return self._memo(
            "dim_restaurant",
            lambda: self._keep(dimensions.dim_restaurant_initial(self.restaurant_source(), self.load_date)),
        )

    def dim_courier(self) -> DataFrame:
        return self._memo(
            "dim_courier",
            lambda: self._keep(
                dimensions.dim_courier(self.clean("couriers", *dimensions.COURIER_COLUMNS), self.raw("zones"))
            ),
        )

    def dim_payment(self) -> DataFrame:
        return self._memo(
            "dim_payment",
            lambda: self._keep(dimensions.dim_payment(self.clean("payments", "method", "payment_status"))),
        )

    def fact_rows(self, orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
        """Fact rows of cleaned ``orders``, with keys looked up in ``dims``."""
        return facts.fact_rows(
            orders,
            self.clean("payments", *facts.PAYMENT_COLUMNS),
            self.clean("reviews", *facts.REVIEW_COLUMNS),
            dims["dim_customer"],
            dims["dim_restaurant"],
            dims["dim_courier"],
            dims["dim_payment"],
        )

    def fact(self) -> DataFrame:
        def build() -> DataFrame:
            orders = facts.number_orders(self.clean("delivery_orders", *facts.ORDER_COLUMNS))
            return self._keep(self.fact_rows(orders, star.full_dimensions(self)))

        return self._memo("fact", build)

    def rated_orders(self, *columns: str) -> DataFrame:
        """``columns`` of the cleaned orders with the rating of each order's latest review."""
        rating = facts.latest_review_per_order(self.clean("reviews", *facts.REVIEW_COLUMNS))
        return self.clean("delivery_orders", *columns).join(rating, "order_id", "left")


# --- cleaned tables ---------------------------------------------------------------


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("delivery_orders")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("customers")


def clean_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("restaurants")


def clean_addresses(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("addresses")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("payments")


def clean_couriers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("couriers")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("order_lines")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).clean("reviews")


def dedup_identical_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_identical_rows(read_source(spark, root, "order_lines"))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.conform_schema(read_source(spark, root, "delivery_orders"))


# --- joins and dimensions ---------------------------------------------------------


def customer_primary_address(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).customer_source()


def restaurant_category_zone(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).restaurant_source()


def dim_customer_initial(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).dim_customer()


def dim_restaurant_initial(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).dim_restaurant()


def dim_courier(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).dim_courier()


def dim_payment(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).dim_payment()


def fact_orders_full(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.at(spark, root).fact()


def fact_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact, then save the mark of its orders; returns the stored mark."""
    from larder.plans import pipeline

    lake, w = _lake(spark, "checkpoint"), Warehouse.at(spark, root)
    lake.replace_batches(w.fact(), "gold", pipeline.FACT, "full")
    orders = w.clean("delivery_orders", "ordered_at")
    pipeline.save_checkpoint(lake, orders)
    stored = lake.read_control(pipeline.CHECKPOINT)
    return facts.fact_checkpoint(orders) if stored is None else stored


# --- metrics and reports ----------------------------------------------------------


def kpi_average_ticket(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_ticket(Warehouse.at(spark, root).clean("delivery_orders", "total_amount"))


def kpi_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.cancellation_rate(Warehouse.at(spark, root).clean("delivery_orders", "status"))


def kpi_average_delivery_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_delivery_time(Warehouse.at(spark, root).clean("delivery_orders", "delivery_minutes"))


def kpi_average_rating(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_rating(Warehouse.at(spark, root).rated_orders("total_amount"))


def kpi_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return metrics.total_revenue(Warehouse.at(spark, root).clean("delivery_orders", "status", "total_amount"))


def kpi_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delivered_orders(Warehouse.at(spark, root).clean("delivery_orders", "status"))


def kpi_items_sold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.items_sold(Warehouse.at(spark, root).clean("order_lines", "quantity"))


def orders_by_period(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    orders = w.clean("delivery_orders", "ordered_at").select(facts.calendar_key("ordered_at").alias("date_key"))
    return metrics.orders_by_period(orders, w.dim_date())


def revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    orders = w.clean("delivery_orders", "restaurant_id", "total_amount")
    return metrics.revenue_by_zone(orders, w.restaurant_source(), key="restaurant_id")


# Dashboard slice of the headline KPIs.
KPI_SLICE = dict(
    date_from=dt.date(2024, 1, 1),
    date_to=dt.date(2024, 6, 30),
    zones=("Centro",),
    methods=("PIX",),
    statuses=("DELIVERED", "CANCELLED"),
)


def kpi_filtered(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    payment = facts.latest_payment_per_order(w.clean("payments", *facts.PAYMENT_COLUMNS))
    zone = w.restaurant_source().select("restaurant_id", "zone")
    orders = w.rated_orders("restaurant_id", "ordered_at", "status", "total_amount", "delivery_minutes")
    described = orders.join(payment, "order_id", "left").join(zone, "restaurant_id", "left")
    return metrics.kpi_slice(described, **KPI_SLICE)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every combination of month, zone, method and status, with subtotals."""
    w = Warehouse.at(spark, root)
    payment = facts.latest_payment_per_order(w.clean("payments", *facts.PAYMENT_COLUMNS))
    # A payment without a status is in no payment dimension.
    method = payment.where("payment_status is not null").select("order_id", "method")
    place = w.restaurant_source().select("restaurant_id", "zone", "city")
    orders = w.rated_orders(
        "restaurant_id", "customer_id", "ordered_at", "status", "total_amount", "delivery_minutes"
    )
    described = orders.join(method, "order_id", "left").join(place, "restaurant_id", "left")
    return metrics.dashboard_cube(metrics.dashboard_partials(described))


def report_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly figures as first reported and as known now."""
    return metrics.report_restatement(read_source(spark, root, "delivery_orders"))


def orders_by_year(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_year(read_source(spark, root, "delivery_orders"))


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    return metrics.orders_by_status(read_source(spark, root, "delivery_orders"))


def latest_n_orders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.latest_n_orders(read_source(spark, root, "delivery_orders"), n=100)


def preview_delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.preview_delivered_orders(
        w.clean("delivery_orders", "status", "ordered_at", "total_amount"), w.clean("reviews", *facts.REVIEW_COLUMNS), n=50
    )


def restaurant_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.restaurant_monthly_scorecard(
        w.clean("delivery_orders", "restaurant_id", "ordered_at", "status", "total_amount", "delivery_minutes"),
        w.clean("reviews", *facts.REVIEW_COLUMNS),
    )


def courier_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.courier_monthly_performance(
        w.clean("delivery_orders", "courier_id", "ordered_at", "status", "delivery_minutes"),
        w.clean("reviews", "order_id", "delivery_rating"),
    )


def top_menu_items_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.top_menu_items_by_revenue(
        w.clean("order_lines", "order_id", "item_id", "unit_price", "quantity"),
        w.clean("delivery_orders", "restaurant_id", "status"),
        w.clean("restaurants", "zone_id"),
        n=10,
    )


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_distinct_customers_by_month(
        Warehouse.at(spark, root).clean("delivery_orders", "customer_id", "ordered_at")
    )


def delivery_time_percentiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.delivery_time_percentiles_by_zone(
        w.clean("delivery_orders", "restaurant_id", "status", "delivery_minutes"), w.clean("restaurants", "zone_id")
    )


# --- menu -------------------------------------------------------------------------

# Search term of the menu search job.
MENU_SEARCH_TERM = "combo"


def search_menu(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import menu

    return menu.search_menu(read_source(spark, root, "menu_items"), MENU_SEARCH_TERM)


def search_menu_index(spark: SparkSession, root: str) -> DataFrame:
    """The menu search answered from an index of name pieces."""
    from larder.plans import menu
    from larder.session import work_folder

    index = menu.MenuIndex(spark, work_folder(spark, "menu-index"))
    return index.build(read_source(spark, root, "menu_items")).search(MENU_SEARCH_TERM)


def exclude_blocked_menu_items(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import menu

    return menu.exclude_blocked_menu_items(read_source(spark, root, "menu_items"))


def first_n_menu_items_per_restaurant(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import menu

    return menu.first_n_menu_items(read_source(spark, root, "menu_items"), n=20)


# --- quality ----------------------------------------------------------------------


def _raw_tables(spark: SparkSession, root: str):
    from larder.sources.tables import read_sources

    return read_sources(spark, root)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    return quality.check_unique(_raw_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    return quality.check_foreign_keys(_raw_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    return quality.check_domains(_raw_tables(spark, root))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    return quality.check_required(_raw_tables(spark, root))


def check_minimum_rows(spark: SparkSession, root: str) -> DataFrame:
    """Threshold report; ``require_minimum_rows`` also fails the run on a miss."""
    from larder.plans import quality

    return quality.check_minimum_rows(spark, _raw_tables(spark, root))


def check_order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    w = Warehouse.at(spark, root)
    return quality.check_order_lifecycle(
        w.clean("delivery_orders", "status", "picked_up_at", "delivered_at"), w.clean("reviews", "order_id")
    )


def require_minimum_rows(spark: SparkSession, root: str) -> DataFrame:
    """The threshold report of ``check_minimum_rows``; logs every row, then fails on a miss."""
    from larder.operators.checks import enforce_thresholds

    report = check_minimum_rows(spark, root)
    enforce_thresholds(report)
    return report


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write valid orders to silver and the others, with their reason, to quarantine; returns the latter."""
    from larder.plans import pipeline

    lake = _lake(spark, "quarantine")
    pipeline.quarantine_load(
        lake,
        read_source(spark, root, "delivery_orders"),
        read_source(spark, root, "customers"),
        read_source(spark, root, "restaurants"),
    )
    return lake.read("quarantine", "delivery_orders").select("order_id", "reason")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    return quality.key_counts(_raw_tables(spark, root))


# --- order totals, keyed updates, derived payments -------------------------------


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import orders as order_plans

    w = Warehouse.at(spark, root)
    return order_plans.order_totals(
        w.clean("delivery_orders", "delivery_fee", "discount"),
        w.clean("order_lines", "order_id", "unit_price", "quantity"),
    )


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import orders as order_plans

    w = Warehouse.at(spark, root)
    return order_plans.patch_order_totals(
        w.clean("delivery_orders", "items_amount", "total_amount", "delivery_fee", "discount"),
        w.clean("order_lines", "order_id", "unit_price", "quantity"),
    )


def derive_payments(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import orders as order_plans

    return order_plans.derive_payments(Warehouse.at(spark, root).clean("delivery_orders", "status", "total_amount", "ordered_at"))


# --- history ----------------------------------------------------------------------


def scd2_history_replay(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans.history import restaurant_history

    return restaurant_history(
        read_source(spark, root, "restaurants"),
        read_source(spark, root, "categories"),
        read_source(spark, root, "zones"),
    )


# --- storage-backed jobs ----------------------------------------------------------
# These write a lake under a new folder of the shared checkpoint root
# (``spark.checkpoint.dir``) and return their reports.


def _lake(spark: SparkSession, name: str):
    from larder.session import work_folder
    from larder.sources.lake import Lake

    return Lake(spark, work_folder(spark, name))


def landing_full_extract(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import pipeline
    from larder.sources.landing import run_id_now

    return pipeline.landing_full_extract(spark, _raw_tables(spark, root), _lake(spark, "landing"), run_id_now())


def publish_layer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the twelve source tables, as one layer, under a second root."""
    from larder.plans import pipeline

    lake = _lake(spark, "publish")
    return pipeline.publish_tables(spark, _raw_tables(spark, root), f"{lake.root}/published/source")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import pipeline
    from larder.sources.landing import run_id_now
    from larder.sources.serving import FolderTarget

    lake = _lake(spark, "full")
    target = FolderTarget(spark, f"{lake.root}/serving")
    return pipeline.full_refresh(
        spark, _raw_tables(spark, root), lake, run_id_now(), target=target, publish_root=f"{lake.root}/published"
    )


def bulk_reload(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import pipeline
    from larder.sources.serving import FolderTarget

    lake = _lake(spark, "reload")
    return pipeline.bulk_reload(spark, _raw_tables(spark, root), FolderTarget(spark, f"{lake.root}/db", "public"))


# --- further reports ----------------------------------------------------------------


def coupon_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return metrics.coupon_usage_by_month(
        w.clean("delivery_orders", "coupon_id", "ordered_at", "total_amount", "discount"), w.raw("coupons")
    )


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_cohort_retention(Warehouse.at(spark, root).clean("delivery_orders", "customer_id", "ordered_at"))


def coupon_validity_check(spark: SparkSession, root: str) -> DataFrame:
    from larder.plans import quality

    w = Warehouse.at(spark, root)
    return quality.coupon_validity_violations(w.clean("delivery_orders", "coupon_id", "ordered_at"), w.raw("coupons"))


def restaurant_settlement(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    orders = w.clean("delivery_orders", "restaurant_id", "status", "ordered_at", "items_amount")
    return operations.restaurant_settlement(orders, w.raw("restaurants"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return operations.payment_reconciliation(
        w.clean("delivery_orders", "status", "total_amount"), w.clean("payments", "order_id", "payment_status", "amount")
    )


def restaurant_peak_load(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return operations.restaurant_peak_load(w.clean("delivery_orders", "restaurant_id", "ordered_at", "picked_up_at"))


def courier_zone_history(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return operations.courier_zone_history(
        w.raw("couriers"), w.raw("zones"), w.clean("delivery_orders", "courier_id", "status", "delivered_at")
    )


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse.at(spark, root)
    return operations.items_bought_together(
        w.clean("delivery_orders", "status"), w.clean("order_lines", "order_id", "item_id", "quantity")
    )


def erase_departed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write both tables without the personal data of departed customers; returns the customers."""
    from larder.plans import pipeline

    lake = _lake(spark, "erasure")
    pipeline.erasure_load(lake, read_source(spark, root, "customers"), read_source(spark, root, "addresses"))
    return lake.read("bronze", "customers")
