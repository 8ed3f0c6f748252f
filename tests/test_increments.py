"""Incremental silver loads and snapshot retention against full rebuilds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import cleaning, increments, pipeline
from larder.sources.lake import Lake
from larder.sources.tables import SPECS, TABLE_NAMES, read_source
from tests.compare import normalise

STAMP = increments.STAMP


def rows(df):
    return normalise(map(tuple, df.drop(STAMP, *pipeline.LINEAGE).collect()))


@pytest.mark.parametrize("table", ["delivery_orders", "customers", "zones"])
def test_silver_load_touches_only_its_blocks(spark, data_dir, scratch, table):
    landed, key, size = read_source(spark, f"{data_dir}/odd", table), SPECS[table].key, 200
    run, lake = F.col("landing_run"), Lake(spark, scratch)
    # The last runs arrive first, so that older versions and dropped keys land late.
    parts = [landed.where(run >= "2026/03/01"), landed.where(run < "2025/06/01"), landed.where(run.between("2025/06/01", "2026/03/01"))]
    for day, part in enumerate(parts, 1):
        before, stamp = lake.blocks("silver", table) or {}, dt.datetime(2026, 7, day)
        old = lake.read("silver", table)
        inserted, updated, removed, unchanged = increments.merge_silver(lake, table, part, stamp, size)
        touched = {r[0] for r in part.select(F.expr(f"{key} div {size}")).distinct().collect()}
        after = lake.blocks("silver", table)
        assert all(after[b] == folder for b, folder in before.items() if b not in touched)
        now = lake.read("silver", table)
        assert inserted + updated + unchanged == now.count() and now.where(F.col(STAMP) == stamp).count() == inserted + updated
        assert removed == (0 if old is None else old.join(now, key, "left_anti").count())
    assert rows(lake.read("silver", table)) == rows(cleaning.CLEANERS[table](landed))
    # Repeating a load changes nothing.
    assert increments.merge_silver(lake, table, parts[1], dt.datetime(2026, 8, 1), size)[:3] == (0, 0, 0)


def test_silver_load_stores_no_copies_of_its_rows(spark, data_dir, scratch, monkeypatch):
    landed, lake = read_source(spark, f"{data_dir}/odd", "payments"), Lake(spark, scratch)
    monkeypatch.setattr(type(landed), "checkpoint", lambda *_, **__: pytest.fail("rows are stored besides the table"))
    increments.merge_silver(lake, "payments", landed.where("payment_id % 2 = 0"), dt.datetime(2026, 7, 1))
    increments.merge_silver(lake, "payments", landed, dt.datetime(2026, 7, 2))
    assert rows(lake.read("silver", "payments")) == rows(cleaning.clean_payments(landed))


def test_daily_refresh_equals_a_full_rebuild(spark, data_dir, scratch):
    sources = {t: read_source(spark, f"{data_dir}/sf0.001", t) for t in TABLE_NAMES}
    earlier = {t: df.where(F.col("landing_run") < "2026/01/01") for t, df in sources.items()}
    lake, run = Lake(spark, f"{scratch}/daily"), "2026/06/11/030000"
    first = pipeline.full_refresh(spark, earlier, lake, "2026/01/01/030000", load_date=dt.date(2026, 1, 1)).count()
    appended = increments.daily_incremental_refresh(spark, sources, lake, run, load_date=dt.date(2026, 6, 11))
    added = {r.order_id for r in appended.select("order_id").collect()}
    silver = {r.order_id for r in lake.read("silver", "delivery_orders").select("order_id").collect()}
    assert added and added <= silver and lake.read_batches("gold", "fact_orders").count() == first + len(added)
    for t in TABLE_NAMES:
        assert rows(lake.read("silver", t)) == rows(cleaning.CLEANERS[t](sources[t])), t


def test_a_landed_run_is_parsed_once(spark, data_dir, scratch, monkeypatch):
    lake, run = Lake(spark, scratch), "2026/06/11/030000"
    sources = {t: read_source(spark, f"{data_dir}/sf0.001", t) for t in TABLE_NAMES}
    pipeline.landing_full_extract(spark, sources, lake, run)
    merged = {}
    monkeypatch.setattr(increments, "silver_incremental_load", lambda _, landed, *rest: merged.update(landed))
    increments.add_run(spark, lake, run)
    for t in TABLE_NAMES:
        assert all("/bronze/" in f for f in merged[t].inputFiles()), t
        assert merged[t].count() == sources[t].count()


def test_expired_snapshots_are_neither_new_nor_held(spark, scratch):
    lake = Lake(spark, scratch)
    for n in range(6):
        lake.write(spark.range(n), "silver", "t")
    names = lake.snapshots("silver", "t")
    lake.hold("report", "silver", "t", names[1])
    # Another run's files are listed but left alone.
    other = Lake(spark, scratch)
    assert other.expirable("silver", "t") == [names[0], names[2]] and other.expire("silver", "t") == []
    assert lake.expire("silver", "t") == [names[0], names[2]] and lake.expire("silver", "t") == []
    assert lake.snapshots("silver", "t") == [names[1], *names[3:]]
    assert [lake.read_snapshot("silver", "t", n).count() for n in lake.snapshots("silver", "t")] == [1, 3, 4, 5]
    lake.hold("report", "silver", "t", None)
    assert lake.expire("silver", "t") == [names[1]]


def test_files_shared_with_a_kept_snapshot_stay(spark, scratch):
    lake = Lake(spark, scratch)
    for load in "abcd":
        lake.add_rows(spark.range(10).withColumn("load", F.lit(load)), "bronze", "t", load)
    lake.add_rows(spark.range(5).withColumn("load", F.lit("b")), "bronze", "t", "b")
    assert len(lake.expire("bronze", "t", keep=1)) == 4
    assert {(r["load"], r["count"]) for r in lake.read("bronze", "t").groupBy("load").count().collect()} == {
        ("a", 10), ("b", 5), ("c", 10), ("d", 10)
    }
