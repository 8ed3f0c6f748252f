"""Streams over small landed files: batch-equal results and restarts from the checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

import pytest

from tests.compare import normalise
from larder.sources.tables import TABLE_NAMES, read_source
from larder.streaming import bronze, facts as stream_facts, orders as stream_orders
from larder.streaming.runs import landed_runs


def _land(spark, folder, rows, schema):
    """Write one Parquet file per landing run into ``folder``, modification time in run order."""
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(rows, schema)
    runs = sorted({r[-1] for r in rows})
    for i, run in enumerate(runs):
        staging = f"{folder}-staging/{run.replace('/', '')}"
        df.where(F.col("landing_run") == run).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = f"{folder}/run-{run.replace('/', '')}.parquet"
        os.replace(f"{staging}/{part}", target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))
    return runs


ORDER_SCHEMA = (
    "order_id long, customer_id long, restaurant_id long, courier_id long, coupon_id long, ordered_at string, "
    "picked_up_at string, delivered_at string, status string, items_amount decimal(10,2), delivery_fee decimal(10,2), "
    "discount decimal(10,2), total_amount decimal(10,2), delivery_minutes string, note string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, landing_run string"
)


def _order(order_id, ordered_at, status, updated, run):
    return (order_id, 1, 1, 1, None, ordered_at, None, None, status, None, None, None, None, None, None,
            updated, updated, run)


def test_latest_status_survives_a_restart_and_ignores_older_versions(spark, scratch):
    d = dt.datetime
    first = [
        _order(1, "2024-01-01 10:00:00", "preparing", d(2024, 1, 1, 10), "2024/01/02/030000"),
        _order(2, "2024-01-01 11:00:00", " in_transit", d(2024, 1, 1, 11), "2024/01/02/030000"),
        _order(1, "2024-01-01 10:00:00", "DELIVERED ", d(2024, 1, 1, 12), "2024/01/03/030000"),
    ]
    later = [
        _order(1, "2024-01-01 10:00:00", "PREPARING", d(2024, 1, 1, 9), "2024/01/04/030000"),
        _order(3, "2024-01-02 10:00:00", "cancelled", d(2024, 1, 2, 10), "2024/01/04/030000"),
    ]
    land = f"{scratch}/landing"
    _land(spark, land, first, ORDER_SCHEMA)
    stream = bronze.landing_stream(spark, land, "delivery_orders", fmt="parquet", max_files=1)
    out, ck = f"{scratch}/status", f"{scratch}/ck"
    stream_orders.run_latest_order_status(spark, stream, out, ck)
    assert stream_orders.compact_latest_status(spark, out) >= 0
    _land(spark, land, later, ORDER_SCHEMA)
    stream = bronze.landing_stream(spark, land, "delivery_orders", fmt="parquet", max_files=1)
    table = stream_orders.run_latest_order_status(spark, stream, out, ck)
    got = {r.order_id: (r.status, r.landing_run) for r in table.collect()}
    assert got == {
        1: ("DELIVERED", "2024/01/03/030000"),
        2: ("IN_TRANSIT", "2024/01/02/030000"),
        3: ("CANCELLED", "2024/01/04/030000"),
    }


def test_a_late_file_with_an_old_time_is_still_read(spark, scratch):
    d = dt.datetime(2024, 1, 1)
    land = f"{scratch}/landing"

    def landed():
        stream = bronze.landing_stream(spark, land, "delivery_orders", fmt="parquet")
        table = stream_orders.run_latest_order_status(spark, stream, f"{scratch}/status", f"{scratch}/ck")
        return {r.order_id for r in table.collect()}

    _land(spark, land, [_order(1, None, "DELIVERED", d, "2024/01/03/030000")], ORDER_SCHEMA)
    assert landed() == {1}
    _land(spark, land, [_order(2, None, "DELIVERED", d, "2024/01/02/030000")], ORDER_SCHEMA)
    year_before = 1_600_000_000 - 365 * 86_400
    os.utime(f"{land}/run-20240102030000.parquet", (year_before, year_before))
    assert landed() == {1, 2}


def test_hourly_kpis_drop_rows_later_than_the_watermark(spark, scratch):
    d = dt.datetime(2024, 1, 1)
    rows = [
        _order(1, "2024-01-05 10:15:00", "DELIVERED", d, "2024/01/06/030000"),
        _order(2, "2024-01-05 10:45:00", "DELIVERED", d, "2024/01/06/030000"),
        # Same order landed again: counted once.
        _order(2, "2024-01-05 10:45:00", "DELIVERED", d, "2024/01/07/030000"),
        # 48 hours before the greatest earlier event time is still accepted; earlier is dropped.
        _order(3, "2024-01-03 10:45:00", "DELIVERED", d, "2024/01/07/030000"),
        _order(4, "2024-01-03 10:44:59", "DELIVERED", d, "2024/01/07/030000"),
        _order(5, "not recorded", "DELIVERED", d, "2024/01/07/030000"),
    ]
    land = f"{scratch}/landing"
    _land(spark, land, rows, ORDER_SCHEMA)
    for max_files in (1, 10):
        stream = bronze.landing_stream(spark, land, "delivery_orders", fmt="parquet", max_files=max_files)
        out = stream_orders.run_order_kpis_hourly(spark, stream, f"{scratch}/k{max_files}", f"{scratch}/ck{max_files}")
        got = {(r.window_start, r.orders) for r in out.collect()}
        assert got == {(dt.datetime(2024, 1, 5, 10), 2), (dt.datetime(2024, 1, 3, 10), 1)}


def test_payment_dedup_emits_first_landing_once(spark, scratch):
    d = dt.datetime(2024, 1, 1)
    schema = (
        "payment_id long, order_id long, method string, payment_status string, amount decimal(10,2), "
        "paid_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz, landing_run string"
    )
    rows = [
        (1, 10, " pix", "pending", None, d, d, d, "2024/01/02/030000"),
        (1, 10, "PIX", "APPROVED", None, d, d, d, "2024/01/03/030000"),
        (2, 11, "card ", "approved", None, d, d, d, "2024/01/03/030000"),
        (2, 11, "card ", "approved", None, d, d, d, "2024/01/03/030000"),
    ]
    land = f"{scratch}/landing"
    _land(spark, land, rows, schema)
    stream = bronze.landing_stream(spark, land, "payments", fmt="parquet", max_files=5)
    out = stream_orders.run_payment_dedup(spark, stream, f"{scratch}/p", f"{scratch}/ck")
    first = normalise([(1, 10, "PIX", "PENDING", "2024/01/02/030000"), (2, 11, "CARD", "APPROVED", "2024/01/03/030000")])
    assert normalise(map(tuple, out.collect())) == first
    # A later landing of payment 2 and a new payment 3 arrive; the stream restarts from its checkpoint.
    later = [
        (2, 11, "CARD", "REFUNDED", None, d, d, d, "2024/01/05/030000"),
        (3, 12, "cash", "approved", None, d, d, d, "2024/01/05/030000"),
    ]
    _land(spark, land, later, schema)
    stream = bronze.landing_stream(spark, land, "payments", fmt="parquet", max_files=5)
    out = stream_orders.run_payment_dedup(spark, stream, f"{scratch}/p", f"{scratch}/ck")
    assert normalise(map(tuple, out.collect())) == first + normalise([(3, 12, "CASH", "APPROVED", "2024/01/05/030000")])


def _star_rows(star):
    dims = [star.dimension("dim_customer"), star.dimension("dim_restaurant"), *map(star.versions, ("dim_courier", "dim_payment"))]
    return [normalise(map(tuple, df.collect())) for df in (star.facts(), *dims)]


def test_star_is_the_same_for_any_number_of_runs_per_batch_and_after_a_stop(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    tables = {t: read_source(spark, root, t) for t in TABLE_NAMES}
    runs = landed_runs([tables["delivery_orders"]])
    # A few weeks of runs suffice; what landed before them comes with the first.
    start, end = runs[-60], runs[-48]
    early = F.when(F.col("landing_run") < start, start).otherwise(F.col("landing_run")).alias("landing_run")
    tables = {
        t: df.where(F.col("landing_run") <= end).select(*[early if c == "landing_run" else c for c in df.columns])
        for t, df in tables.items()
    }

    def star(name, **options):
        return stream_facts.OrderStar(spark, tables.__getitem__, f"{scratch}/{name}", **options)

    for options in ({}, {"so_far": True, "details": False}):
        kind = f"{len(options)}"
        whole = star(f"whole{kind}", **options)
        whole.drain(f"{scratch}/whole{kind}-checkpoint", 1000)
        expected = _star_rows(whole)
        assert sum(expected[0].values()) > 0

        # Five runs a batch, stopped once after the dimensions of the second batch were written.
        write, calls = stream_facts.write_batch, []

        def stop(df, path, batch_id):
            if batch_id == 1 and path.endswith(stream_facts.FACT) and not calls:
                calls.append(path)
                raise RuntimeError("stopped before the facts were written")
            write(df, path, batch_id)

        monkeypatch.setattr(stream_facts, "write_batch", stop)
        parts = star(f"parts{kind}", **options)
        with pytest.raises(Exception, match="stopped before"):
            parts.drain(f"{scratch}/parts{kind}-checkpoint", 5)
        parts.drain(f"{scratch}/parts{kind}-checkpoint", 4)
        monkeypatch.setattr(stream_facts, "write_batch", write)
        assert _star_rows(parts) == expected
