"""Property tests: surrogate keys and type-2 history laws on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import number_rows, scd2_initial, scd2_merge

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60, unique=True)


@SETTINGS
@given(ids=ids, partitions=st.integers(min_value=1, max_value=5), block=st.sampled_from([3, 10, 10_000]))
def test_keys_are_gap_free_and_follow_the_natural_order(spark, ids, partitions, block):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(partitions)
    got = {r.id: r.sk for r in number_rows(df, ["id"], "sk", block=block).collect()}
    assert got == {i: rank for rank, i in enumerate(sorted(ids), start=1)}


cities = st.sampled_from(["A", "B", None])
loads = st.lists(
    st.dictionaries(st.integers(min_value=0, max_value=6), cities, min_size=0, max_size=6), min_size=1, max_size=3
)


@SETTINGS
@given(loads=loads)
def test_history_laws_hold_after_any_sequence_of_loads(spark, loads):
    schema = "id long, city string"
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(len(loads))]
    dim = None
    for day, load in zip(days, loads):
        src = spark.createDataFrame(sorted(load.items()), schema)
        dim = scd2_initial(src, ["id"], "sk", day) if dim is None else scd2_merge(dim, src, ["id"], ["city"], "sk", day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    rows = dim.collect()
    keys = sorted(r.sk for r in rows)
    assert keys == list(range(1, len(rows) + 1))
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    seen = set().union(*[set(load) for load in loads])
    assert set(by_id) == seen
    for key_id, versions in by_id.items():
        versions.sort(key=lambda r: (r.valid_from, r.sk))
        assert sum(r.is_current for r in versions) == 1
        assert versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
        last_seen = [load[key_id] for load in loads if key_id in load][-1]
        assert versions[-1].city == last_seen
    # Loading the last source again changes nothing.
    last = spark.createDataFrame(sorted(loads[-1].items()), schema)
    again = scd2_merge(dim, last, ["id"], ["city"], "sk", days[-1] + dt.timedelta(days=1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
