"""Landing CSV round trip, lake snapshots, loads and their reruns."""

import datetime as dt
import gzip
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators.checks import ThresholdsNotMet
from larder.plans import cleaning, jobs, pipeline
from tests.compare import normalise
from larder.sources import landing
from larder.sources.lake import Lake
from larder.sources.serving import FolderTarget
from larder.sources.tables import TABLE_NAMES, read_sources


def test_landing_csv_round_trip_is_lossless(spark, scratch):
    # Made-up review comments for the test, with the awkward characters text can hold.
    texts = ['a,b "quoted"\nsecond line', "", None, "  leading and trailing  ", "emoji 😀 ação", "\\N", '"']
    rows = [
        (i, 1, Decimal("4.5"), None, Decimal("1.0"), t, dt.datetime(2024, 1, 1, 10, 0, 0, 123456 + i),
         dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 3, 4, 5, 6), "2024/01/02/030000")
        for i, t in enumerate(texts)
    ]
    schema = landing.extract_schema("reviews")
    df = spark.createDataFrame(rows, schema)
    n = landing.write_run(df, f"{scratch}/landing", "reviews", "2024/01/02/030000", files_hint=3)
    back = landing.read_runs(spark, f"{scratch}/landing", "reviews")
    assert n == len(rows)
    assert back.schema == schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_landing_files_take_less_room_than_their_text(spark, scratch):
    rows = spark.range(20_000).select("id", F.lit("a comment that many rows share").alias("comment"))
    landing.write_run(rows, scratch, "reviews", "2024/01/02/030000")
    stored = sum(f.stat().st_size for f in Path(landing.run_path(scratch, "reviews", "2024/01/02/030000")).glob("part-*"))
    assert stored < 20_000 * len("a comment that many rows share") / 4


def test_landing_files_are_compressed_at_the_fastest_level(spark, scratch):
    rows = spark.range(20_000).select("id", F.concat_ws(" ", F.col("id") % 97, F.col("id") % 89, F.lit("euros")).alias("comment"))
    landing.write_run(rows.coalesce(1), scratch, "reviews", "2024/01/02/030000")
    [stored] = Path(landing.run_path(scratch, "reviews", "2024/01/02/030000")).glob("part-*")
    packed = stored.read_bytes()
    fastest, default = (len(gzip.compress(gzip.decompress(packed), level)) for level in (1, 6))
    assert abs(len(packed) - fastest) < abs(len(packed) - default)


def codecs(folder):
    files = [pq.ParquetFile(f).metadata for f in Path(folder).rglob("*.parquet")]
    return {m.row_group(g).column(0).compression for m in files for g in range(m.num_row_groups)}


def test_lake_tables_are_stored_compactly(spark, scratch):
    lake = Lake(spark, scratch)
    lake.write(spark.range(9), "silver", "whole")
    lake.add_rows(spark.range(9), "silver", "added", "a")
    lake.replace_blocks(spark.range(9), "silver", "blocks", "id", 5, {0, 1})
    lake.append_batch(spark.range(9), "silver", "batches", "a")
    lake.append_batch(spark.range(9), "silver", "batches", "b")
    assert codecs(scratch) == {"ZSTD"}


def test_rising_keys_are_stored_as_differences(spark, scratch):
    Lake(spark, scratch).write(spark.range(100_000), "silver", "keys")
    assert sum(f.stat().st_size for f in Path(scratch).rglob("*.parquet")) < 100_000


def test_served_tables_are_stored_compactly(spark, scratch):
    target = FolderTarget(spark, scratch)
    target.replace("t", spark.range(9))
    target.append("t", spark.range(9))
    assert codecs(scratch) == {"ZSTD"}


def test_published_copies_are_stored_compactly(spark, scratch):
    pipeline.publish_tables(spark, {"t": spark.range(9)}, scratch)
    assert codecs(scratch) == {"ZSTD"}


def test_full_refresh_builds_the_star_and_a_rerun_keeps_keys(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    sources = read_sources(spark, root)
    lake = Lake(spark, f"{scratch}/lake")
    target = FolderTarget(spark, f"{scratch}/serving")
    fact = pipeline.full_refresh(spark, sources, lake, "2026/06/11/030000", target=target)
    expected = jobs.fact_orders_full(spark, root)
    assert normalise(map(tuple, fact.select(*expected.columns).collect())) == normalise(map(tuple, expected.collect()))
    again = pipeline.full_refresh(spark, sources, lake, "2026/06/12/030000", target=target)
    assert normalise(map(tuple, again.select(*expected.columns).collect())) == normalise(map(tuple, expected.collect()))
    served = target.read("dim_restaurant")
    assert served.where(~F.col("is_current")).count() == 0
    audit = {(r.layer, r.table_name): r.present for r in pipeline.audit_layers(spark, lake).collect()}
    assert all(audit.values()) and len(audit) == 3 * len(TABLE_NAMES) + 6


def test_incremental_load_rerun_after_a_stop_appends_nothing_twice(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    cutoff = "2025/01/01/030000"
    earlier = {t: df.where(F.col("landing_run") < cutoff) for t, df in read_sources(spark, root).items()}
    lake = Lake(spark, f"{scratch}/lake")
    pipeline.full_refresh(spark, earlier, lake, "2025/01/01/030000", load_date=dt.date(2025, 1, 1))
    before = lake.read_batches("gold", "fact_orders").count()
    pipeline.landing_full_extract(spark, read_sources(spark, root), lake, "2026/06/11/030000")
    pipeline.bronze_load(spark, lake)
    pipeline.silver_load(spark, lake)
    first = [tuple(r) for r in pipeline.gold_incremental_load(spark, lake, "20260611030000").collect()]
    # A rerun of the same increment, as after a stop before the checkpoint was saved.
    second = pipeline.gold_incremental_load(spark, lake, "20260611030000")
    assert normalise(first) == normalise(map(tuple, second.collect()))
    total = lake.read_batches("gold", "fact_orders")
    assert total.count() == before + len(first)
    assert total.groupBy("order_id").count().where("count > 1").count() == 0
    keys = sorted(r.order_key for r in total.select("order_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    last_date, last_id = pipeline.read_checkpoint(lake)
    assert last_id == max(r[1] for r in first)


def test_bulk_reload_rejects_orphans_and_their_children(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    target = FolderTarget(spark, scratch, "db")
    report = {r.table_name: r for r in pipeline.bulk_reload(spark, read_sources(spark, root), target).collect()}
    assert [report[t].load_order for t in TABLE_NAMES] == list(range(1, 13))
    lines = target.read("order_lines")
    orders = target.read("delivery_orders").select("order_id")
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    for t in TABLE_NAMES:
        assert report[t].rows_loaded + report[t].rows_rejected == target.read(t).count() + report[t].rows_rejected


def test_first_daily_extract_after_a_full_load_lands_new_and_edited_rows(spark, data_dir, scratch):
    sources = read_sources(spark, f"{data_dir}/sf0.001")
    earlier = {t: df.where(F.col("landing_run") < "2025/01/01/030000") for t, df in sources.items()}
    lake = Lake(spark, scratch)
    pipeline.landing_full_extract(spark, earlier, lake, "2025/01/01/030000")
    report = pipeline.landing_incremental_extract(spark, sources, lake, "2025/01/02/030000", pipeline.BY_UPDATE)
    landed = {r.table_name: r.rows for r in report.collect()}
    for t in ("delivery_orders", "order_lines", "payments", "reviews"):
        last = earlier[t].agg(F.max("updated_at")).collect()[0][0]
        newer = [r for r in sources[t].select("updated_at").collect() if r.updated_at > last]
        assert landed[t] == len(newer) < sources[t].count()
    again = pipeline.landing_incremental_extract(spark, sources, lake, "2025/01/03/030000", pipeline.BY_UPDATE)
    assert {r.table_name: r.rows for r in again.collect()}["delivery_orders"] == 0


def test_a_failed_full_load_leaves_the_earlier_fact_readable(spark, scratch):
    lake = Lake(spark, scratch)
    lake.replace_batches(spark.range(5), "gold", "fact_orders", "first")
    lake.append_batch(spark.range(5, 7), "gold", "fact_orders", "second")
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        lake.replace_batches(broken, "gold", "fact_orders", "third")
    assert sorted(r.id for r in lake.read_batches("gold", "fact_orders").collect()) == list(range(7))


def test_quarantine_writes_each_order_to_one_side_with_counts(spark, data_dir, scratch):
    lake = Lake(spark, scratch)
    tables = read_sources(spark, f"{data_dir}/odd")
    pipeline.quarantine_load(lake, tables["delivery_orders"], tables["customers"], tables["restaurants"])
    valid = {r.order_id for r in lake.read("silver", "delivery_orders").collect()}
    invalid = [(r.order_id, r.reason) for r in lake.read("quarantine", "delivery_orders").collect()]
    counts = {r.reason: r.orders for r in lake.read("quarantine", "order_reasons").collect()}
    assert valid.isdisjoint({i for i, _ in invalid})
    assert len(valid) + len(invalid) == tables["delivery_orders"].select("order_id").distinct().count()
    assert counts == {reason: [r for _, r in invalid].count(reason) for _, reason in invalid}


def test_an_empty_batch_keeps_the_saved_checkpoint(spark, scratch):
    lake = Lake(spark, scratch)
    assert pipeline.read_checkpoint(lake) == (dt.date(2020, 1, 1), 0)
    orders = spark.createDataFrame([(7, dt.datetime(2024, 5, 1)), (9, dt.datetime(2024, 4, 1))], "order_id long, ordered_at timestamp_ntz")
    assert pipeline.save_checkpoint(lake, orders)
    assert not pipeline.save_checkpoint(lake, orders.limit(0))
    assert pipeline.read_checkpoint(lake) == (dt.date(2024, 5, 1), 9)


def test_missing_rows_fail_the_job(spark, data_dir):
    with pytest.raises(ThresholdsNotMet, match="delivery_orders .* < 50000"):
        jobs.require_minimum_rows(spark, f"{data_dir}/sf0.001")


def test_conformed_orders_have_every_declared_column(spark):
    df = spark.createDataFrame([("45d", 1, "note"), ("45.9", 2, None)], "delivery_minutes string, order_id long, note string")
    out = cleaning.conform_schema(df)
    assert out.columns == [c.name for c in landing.extract_schema("delivery_orders")]
    got = {r.order_id: (r.delivery_minutes, r.discount, r.status, r.ordered_at) for r in out.collect()}
    assert got == {1: (None, Decimal("0.00"), None, None), 2: (45, Decimal("0.00"), None, None)}
