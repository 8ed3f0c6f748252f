"""Generic operators against brute-force answers on small built tables."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import (
    changed_columns,
    distinct_rows,
    latest_per_key,
    number_rows,
    scd2_initial,
    scd2_merge,
    top_n_per_group,
    update_by_key,
)


def test_number_rows_equals_global_row_number_across_ranges(spark):
    random.seed(3)
    ids = random.sample(range(100_000), 3000)
    rows = [(i, None if i % 97 == 0 else f"k{i % 13}") for i in ids]
    df = spark.createDataFrame(rows, "id long, g string").repartition(7)
    ranged = number_rows(df, ["g", "id"], "sk", start=10, block=200)
    w = Window.orderBy(F.col("g").asc_nulls_first(), "id")
    brute = df.withColumn("sk", F.row_number().over(w) + 10)
    assert sorted(map(tuple, ranged.collect())) == sorted(map(tuple, brute.collect()))
    keys = [r.sk for r in ranged.collect()]
    assert sorted(keys) == list(range(11, 11 + len(rows)))


def test_latest_per_key_prefers_updated_then_run(spark):
    rows = [
        (1, "a", dt.datetime(2024, 1, 1), "2024/01/02/030000"),
        (1, "b", dt.datetime(2024, 1, 5), "2024/01/03/030000"),
        (1, "old", dt.datetime(2024, 1, 2), "2024/01/09/030000"),
        (2, "x", dt.datetime(2024, 1, 1), "2024/01/02/030000"),
        (2, "y", dt.datetime(2024, 1, 1), "2024/01/04/030000"),
        (3, None, None, "2024/01/02/030000"),
    ]
    df = spark.createDataFrame(rows, "k long, v string, updated_at timestamp_ntz, landing_run string")
    got = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    assert got == {1: "b", 2: "y", 3: None}


def test_distinct_rows_keeps_smallest_ignored_value_and_is_idempotent(spark):
    rows = [(1, None, "r2"), (1, None, "r1"), (1, 5, "r3"), (2, 5, "r1")]
    df = spark.createDataFrame(rows, "a long, b long, landing_run string")
    once = distinct_rows(df)
    assert sorted(map(tuple, once.collect()), key=str) == sorted([(1, None, "r1"), (1, 5, "r3"), (2, 5, "r1")], key=str)
    assert sorted(map(tuple, distinct_rows(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_top_n_per_group_matches_plain_window_with_hot_group(spark):
    random.seed(5)
    rows = [("hot", i, random.randint(0, 50)) for i in range(2000)] + [
        (f"g{j}", i, random.randint(0, 50)) for j in range(5) for i in range(30)
    ] + [(None, i, i) for i in range(12)]
    df = spark.createDataFrame(rows, "g string, item long, v long")
    order = [F.col("v").desc(), F.col("item").asc()]
    got = top_n_per_group(df, ["g"], order, 10, spread_by=["item"], spread=8)
    w = Window.partitionBy("g").orderBy(*order)
    brute = df.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_update_by_key_patches_only_matches(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")], "k long, v long, other string")
    changes = spark.createDataFrame([(1, 11), (3, None), (9, 99)], "k long, v long")
    out = update_by_key(target, changes, "k", ["v"])
    assert sorted(map(tuple, out.collect())) == [(1, 11, "a", True), (2, 20, "b", False), (3, None, "c", False)]
    again = update_by_key(out.drop("updated"), changes, "k", ["v"]).drop("updated")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.drop("updated").collect()))


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
END = dt.date(9999, 12, 31)


def _scd2_scenario(spark):
    schema = "id long, name string, city string"
    first = spark.createDataFrame([(1, "Ana", "A"), (2, "Bo", "B"), (3, "Cy", None), (4, "Di", "D")], schema)
    second = spark.createDataFrame([(0, "Ed", "E"), (1, "Anna", "A"), (2, "Bo", "X"), (3, "Cy", "C")], schema)
    dim = scd2_initial(first, ["id"], "sk", D1)
    return dim, second


def test_scd2_merge_follows_the_type2_rules(spark):
    dim, second = _scd2_scenario(spark)
    merged = scd2_merge(dim, second, ["id"], ["city"], "sk", D2)
    expected = [
        (1, 1, "Ana", "A", D1, END, True),
        (2, 2, "Bo", "B", D1, D2, False),
        (3, 3, "Cy", None, D1, D2, False),
        (4, 4, "Di", "D", D1, END, True),
        (5, 2, "Bo", "X", D2, END, True),
        (6, 3, "Cy", "C", D2, END, True),
        (7, 0, "Ed", "E", D2, END, True),
    ]
    assert sorted(map(tuple, merged.collect())) == expected
    rerun = scd2_merge(merged, second, ["id"], ["city"], "sk", dt.date(2024, 3, 1))
    assert sorted(map(tuple, rerun.collect())) == expected
    current = merged.where("is_current").groupBy("id").count().where("count > 1")
    assert current.count() == 0


def test_changed_columns_names_differences_null_safely(spark):
    cur = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id long, p string, q string")
    src = spark.createDataFrame([(1, "a", "n"), (2, "z", "w"), (3, "c", "y"), (4, "d", "d")], "id long, p string, q string")
    got = {r.id: r.changed_columns for r in changed_columns(cur, src, ["id"], ["q", "p"]).collect()}
    assert got == {1: ["q"], 2: ["p", "q"]}


def test_late_changes_rewrite_closed_history_but_not_earlier_beliefs(spark):
    from larder.operators.bitemporal import history_as_known

    d = dt.date
    schema = "id long, price int, day date, arrived date, updated_at date, landing_run string"
    rows = [
        (1, 10, d(2024, 1, 1), d(2024, 1, 2)),
        (1, 30, d(2024, 3, 1), d(2024, 3, 2)),
        # Arrives in May, held from February.
        (1, 20, d(2024, 2, 1), d(2024, 5, 1)),
        (2, None, d(2024, 1, 1), d(2024, 1, 2)),
        (2, None, d(2024, 2, 1), d(2024, 2, 2)),
    ]
    changes = spark.createDataFrame([(*r, r[2], str(r[3])) for r in rows], schema)
    end, got = d(9999, 12, 31), history_as_known(changes.union(changes), "id", ["price"], "day", "arrived").collect()
    assert {tuple(r) for r in got} == {
        (1, 10, d(2024, 1, 1), end, d(2024, 1, 2), d(2024, 3, 2)),
        (1, 10, d(2024, 1, 1), d(2024, 3, 1), d(2024, 3, 2), d(2024, 5, 1)),
        (1, 10, d(2024, 1, 1), d(2024, 2, 1), d(2024, 5, 1), end),
        (1, 20, d(2024, 2, 1), d(2024, 3, 1), d(2024, 5, 1), end),
        (1, 30, d(2024, 3, 1), end, d(2024, 3, 2), end),
        (2, None, d(2024, 1, 1), end, d(2024, 1, 2), end),
    }


def test_scattered_keys_are_numbered_in_order(spark):
    from larder.operators.keys import number_scattered_rows

    rng = random.Random(11)
    texts = sorted({"".join(rng.choices("abcé", k=rng.randint(0, 9))) for _ in range(500)}, key=lambda t: t.encode())
    rows = [(t, rng.getrandbits(63) - 2**62) for t in texts]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "name string, id long").repartition(7)
    got = number_scattered_rows(df, ["name"], "n", start=5).collect()
    assert {r.name: r.n for r in got} == {t: i for i, t in enumerate(texts, 6)}
    got = number_scattered_rows(df, ["id"], "n").collect()
    assert [r.n for r in sorted(got, key=lambda r: r.id)] == list(range(1, len(rows) + 1))
    assert number_scattered_rows(df.limit(0), ["id"], "n").count() == 0
