"""Domain plans on small hand-made tables: KPIs, history replay, totals."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larder.plans import menu, metrics
from larder.plans.dimensions import dim_restaurant_initial, dim_restaurant_merge, restaurant_category_zone
from larder.plans.cleaning import clean_restaurants
from larder.plans.history import restaurant_history, run_date
from larder.plans.orders import order_totals
from larder.plans.facts import filter_after_mark
from larder.sources.tables import read_source


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "total_amount decimal(10,2), status string, delivery_minutes int, rating decimal(2,1)"
    )


def test_headline_kpis_on_four_orders(spark):
    fact = _fact(
        spark,
        [
            (Decimal("10"), "DELIVERED", 30, Decimal("4.0")),
            (Decimal("20"), "DELIVERED", None, None),
            (Decimal("30"), "IN_TRANSIT", 45, Decimal("5.0")),
            (Decimal("40"), "CANCELLED", None, None),
        ],
    )
    assert metrics.average_ticket(fact).first()[0] == 25.0
    assert metrics.cancellation_rate(fact).first()[0] == 25.0
    assert metrics.total_revenue(fact).first()[0] == Decimal("60.00")
    assert metrics.delivered_orders(fact).first()[0] == 2
    assert metrics.average_delivery_time(fact).first()[0] == 37.5
    assert metrics.average_rating(fact).first()[0] == 4.5


def test_kpis_on_no_rows_are_null_without_error(spark):
    fact = _fact(spark, [])
    assert metrics.average_ticket(fact).first()[0] is None
    assert metrics.cancellation_rate(fact).first()[0] is None
    assert metrics.average_delivery_time(fact).first()[0] is None
    assert metrics.average_rating(fact).first()[0] is None
    assert metrics.total_revenue(fact).first()[0] is None
    assert metrics.delivered_orders(fact).first()[0] == 0


def test_order_totals_are_exact_decimals(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("0.00"), Decimal("0.00")), (2, Decimal("1.00"), Decimal("50.00")), (3, Decimal("0"), Decimal("0"))],
        "order_id long, delivery_fee decimal(10,2), discount decimal(10,2)",
    )
    lines = spark.createDataFrame(
        [(1, Decimal("0.10"), 1), (1, Decimal("0.20"), 1), (2, Decimal("5.00"), 2), (2, Decimal("9.99"), 0), (9, Decimal("1"), 1)],
        "order_id long, unit_price decimal(10,2), quantity int",
    )
    got = {r.order_id: (r.items_amount, r.total_amount) for r in order_totals(orders, lines).collect()}
    assert got == {1: (Decimal("0.30"), Decimal("0.30")), 2: (Decimal("10.00"), Decimal("0.00"))}


def test_filter_after_mark_keeps_later_dates_and_higher_ids_on_the_mark_date(spark):
    rows = [(100, "2024-03-10 10:00:00"), (101, "2024-03-10 11:00:00"), (50, "2024-03-11 09:00:00"), (102, "2024-03-09 08:00:00")]
    orders = spark.createDataFrame(rows, "order_id long, t string").select(
        "order_id", F.col("t").cast("timestamp_ntz").alias("ordered_at")
    )
    kept = sorted(r.order_id for r in filter_after_mark(orders, dt.date(2024, 3, 10), 100).collect())
    assert kept == [50, 101]


def _restaurant_rows():
    ts = dt.datetime
    # (id, category, zone, trade_name, commission, status, updated_at, landing_run)
    return [
        (1, 1, 1, "Um", Decimal("10.00"), "ACTIVE", ts(2024, 1, 1), "2024/01/02/030000"),
        (2, 1, 2, "Dois", Decimal("12.00"), " inactive", ts(2024, 1, 1), "2024/01/02/030000"),
        (1, 1, 1, "Um Novo", Decimal("10.00"), "ACTIVE", ts(2024, 1, 5), "2024/01/06/030000"),
        (2, 1, 2, "Dois", Decimal("12.00"), "active ", ts(2024, 1, 5), "2024/01/06/030000"),
        (1, 1, 2, "Um", Decimal("11.00"), "ACTIVE", ts(2024, 1, 9), "2024/01/10/030000"),
        (3, 2, 1, "Tres", Decimal("15.00"), "ACTIVE", ts(2024, 1, 9), "2024/01/10/030000"),
        (2, 1, 2, "Dois", Decimal("12.00"), "SUSPENDED", ts(2024, 1, 12), "2024/01/13/030000"),
        (1, 1, 2, "Um", Decimal("11.00"), "ACTIVE", ts(2024, 1, 3), "2024/01/13/030000"),
        (3, 2, 1, "Tres", Decimal("16.00"), "ACTIVE", ts(2024, 1, 14), "2024/01/15/030000"),
        (3, 2, 1, "Tres", Decimal("16.00"), "ACTIVE", ts(2024, 1, 14), "2024/01/15/030000"),
        (2, 1, 3, "Dois", Decimal("12.00"), "ACTIVE", ts(2024, 1, 16), "2024/01/17/030000"),
    ]


def test_history_replay_equals_step_by_step_merges(spark):
    restaurants = spark.createDataFrame(
        _restaurant_rows(),
        "restaurant_id long, category_id long, zone_id long, trade_name string, commission_rate decimal(5,2), "
        "status string, updated_at timestamp_ntz, landing_run string",
    ).withColumn("created_at", F.col("updated_at")).withColumn("legal_name", F.lit(None).cast("string")).withColumn(
        "tax_id", F.lit(None).cast("string")
    )
    t0 = dt.datetime(2020, 1, 1)
    categories = spark.createDataFrame(
        [(1, "Pizza", t0, "2020/01/01/030000"), (2, "Sushi", t0, "2020/01/01/030000")],
        "category_id long, name string, updated_at timestamp_ntz, landing_run string",
    )
    zones = spark.createDataFrame(
        [(1, "Centro", "A", t0, "2020/01/01/030000"), (2, "Centro", "B", t0, "2020/01/01/030000"),
         (3, "Norte", "A", t0, "2020/01/01/030000")],
        "zone_id long, district string, city string, updated_at timestamp_ntz, landing_run string",
    )
    runs = sorted({r[7] for r in _restaurant_rows()})
    dim = None
    for run in runs:
        upto = restaurants.where(F.col("landing_run") <= run)
        source = restaurant_category_zone(clean_restaurants(upto), categories, zones)
        day = dt.datetime.strptime(run[:10], "%Y/%m/%d").date()
        dim = dim_restaurant_initial(source, day) if dim is None else dim_restaurant_merge(dim, source, day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    closed_form = restaurant_history(restaurants, categories, zones)
    assert sorted(map(tuple, closed_form.collect())) == sorted(map(tuple, dim.collect()))
    assert closed_form.where("is_current").groupBy("restaurant_id").count().where("count > 1").count() == 0


def test_indexed_search_finds_what_a_scan_finds(spark, data_dir, scratch):
    items = read_source(spark, f"{data_dir}/odd", "menu_items")
    short = [(-1, 1, "Xy"), (-2, 1, ""), (-3, 1, None), (-4, 1, "ÀÉ%_ combo")]
    columns = {"item_id": "long", "restaurant_id": "long", "name": "string"}
    more = spark.createDataFrame(short, ", ".join(f"{c} {k}" for c, k in columns.items()))
    items = items.unionByName(more, allowMissingColumns=True)
    index = menu.MenuIndex(spark, scratch + "/index").build(items)
    for term in ("combo", "COMBO c", "àé%", "a", "Xy", "", "de fr", "nothing such", "ee"):
        expected = {tuple(r) for r in menu.search_menu(items, term).collect()}
        assert {tuple(r) for r in index.search(term).collect()} == expected, term
