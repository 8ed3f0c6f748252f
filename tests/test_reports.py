"""Approximate reports within their stated errors, published layers and key ranges."""

import datetime as dt
import random

from larder.plans import metrics, pipeline
from larder.sources.database import number_of_ranges
from larder.sources.lake import Lake


def test_distinct_customers_are_within_five_percent(spark):
    rng = random.Random(3)
    people = {1: 40, 2: 3000, 3: 20_000}
    rows = [
        (dt.datetime(2024, month, rng.randint(1, 28), 12), rng.randrange(n)) for month, n in people.items() for _ in range(2 * n)
    ]
    orders = spark.createDataFrame([*rows, (None, 1)], "ordered_at timestamp_ntz, customer_id long")
    got = {r.month.month: r for r in metrics.approx_distinct_customers_by_month(orders).collect()}
    assert got.keys() == people.keys()
    for month in people:
        customers = [c for at, c in rows if at.month == month]
        assert got[month].orders == len(customers)
        assert abs(got[month].distinct_customers / len(set(customers)) - 1) <= 0.05


def test_delivery_percentiles_are_within_one_percent_of_the_ranks(spark):
    rng = random.Random(4)
    # Restaurant 4 is unknown; restaurant 3 has no zone.
    zones = {1: 10, 2: 10, 3: None}
    rows = [(rng.choice((1, 2, 2, 2, 3, 4)), "DELIVERED", int(rng.expovariate(0.03))) for _ in range(20_000)]
    others = [(1, "CANCELLED", 9999), (2, "DELIVERED", None)] * 2000
    orders = spark.createDataFrame(rows + others, "restaurant_id long, status string, delivery_minutes int")
    restaurants = spark.createDataFrame(list(zones.items()), "restaurant_id long, zone_id long")
    got = {r.zone_id: r for r in metrics.delivery_time_percentiles_by_zone(orders, restaurants).collect()}
    assert got.keys() == {10, None}
    for zone, r in got.items():
        minutes = [m for restaurant, _, m in rows if restaurant in zones and zones[restaurant] == zone]
        n = len(minutes)
        assert r.deliveries == n
        for share, value in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            assert value in minutes
            assert sum(m <= value for m in minutes) >= (share - 0.01) * n
            assert sum(m < value for m in minutes) <= (share + 0.01) * n


def test_a_published_layer_holds_the_latest_snapshots_unchanged(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    lake.write(spark.range(9), "silver", "zones", "first")
    lake.write(spark.range(4), "silver", "zones", "second")
    lake.write(spark.range(0), "silver", "coupons", "first")
    for _ in range(2):
        report = pipeline.publish_layer(spark, lake, "silver", f"{scratch}/copy")
        assert {tuple(r) for r in report.collect()} == {("zones", 4), ("coupons", 0)}
    copy = spark.read.parquet(f"{scratch}/copy/silver/zones")
    assert sorted(r.id for r in copy.collect()) == [0, 1, 2, 3]


def test_key_ranges_follow_the_keys_up_to_a_limit():
    assert [number_of_ranges(1, high, 100, 8) for high in (1, 100, 101, 800, 10**12)] == [1, 1, 2, 8, 8]
