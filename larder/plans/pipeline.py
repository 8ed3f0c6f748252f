"""End-to-end loads: landing -> bronze -> silver -> gold star -> serving.

Each stage reads the previous layer from the lake and writes new snapshots, so
any stage can be rerun alone.  Counts come from observed metrics of the
writes themselves (no second pass).  Marks and the fact checkpoint are saved
only after the data they cover, so a stop anywhere followed by a rerun loses
nothing and duplicates nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.plans import cleaning, facts, quality
from larder.plans.jobs import LOAD_DATE, Warehouse
from larder.plans.star import STAR_TABLES, full_dimensions, merged_dimensions, new_fact_rows, new_orders
from larder.session import materialize
from larder.sources import files
from larder.sources import landing as landing_area
from larder.sources.lake import Lake
from larder.sources.tables import SPECS, TABLE_NAMES

FACT = "fact_orders"
HISTORY_DIMENSIONS = ("dim_customer", "dim_restaurant")
LINEAGE = ("_ingested_at", "_source_table", "_source_layer")


def _report(spark: SparkSession, rows: list[tuple], fields: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    return spark.createDataFrame(rows, schema)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Independent per-table jobs are submitted from a few threads at once so that
# small tables do not leave the cluster idle between jobs.
TABLE_JOBS_IN_FLIGHT = 4


def for_each_table(fn, tables, in_flight: int = TABLE_JOBS_IN_FLIGHT) -> list:
    """``[fn(t) for t in tables]`` with up to ``in_flight`` Spark jobs running together."""
    from concurrent.futures import ThreadPoolExecutor

    tables = list(tables)
    if in_flight <= 1 or len(tables) <= 1:
        return [fn(t) for t in tables]
    with ThreadPoolExecutor(max_workers=in_flight) as pool:
        return list(pool.map(fn, tables))


# --- landing ------------------------------------------------------------------------


def landing_full_extract(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake, run_id: str) -> DataFrame:
    """Land every table whole under one run stamp; one report row per table.

    The latest update time of each append-only table is saved as its mark, so
    that the next daily extract starts from there.
    """
    marks = {}

    def land(t: str) -> tuple:
        if SPECS[t].mark_column is None:
            return (t, run_id, landing_area.write_run(sources[t], lake.landing, t, run_id))
        n, mark = _land_marked(sources[t], lake, t, run_id, BY_UPDATE)
        if mark is not None:
            marks[t] = mark
        return (t, run_id, n)

    rows = for_each_table(land, TABLE_NAMES)
    save_marks(spark, lake, marks, BY_UPDATE)
    return _report(spark, rows, [("table_name", T.StringType()), ("run_id", T.StringType()), ("rows", T.LongType())])


# What an extract mark measures: the table's rising key, which finds new rows only,
# or the time of the last update (in microseconds since 1970), which finds edited rows too.
BY_KEY, BY_UPDATE = "key", "update"


def _marked_value(t: str, by: str) -> Column:
    if by == BY_KEY:
        return F.col(SPECS[t].mark_column)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("updated_at"))


def _after_mark(t: str, by: str, mark: int) -> Column:
    """Rows past the mark; the plain comparison can be pushed down to the source."""
    if by == BY_KEY:
        return F.col(SPECS[t].mark_column) > F.lit(mark)
    time = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=mark)
    # A row without an update time cannot be known to have landed.
    return F.col("updated_at").isNull() | (F.col("updated_at") > F.lit(str(time)).cast("timestamp_ntz"))


def _land_marked(rows: DataFrame, lake: Lake, t: str, run_id: str, by: str) -> tuple[int, int | None]:
    """Land ``rows``; returns their number and highest mark."""
    obs = Observation(f"mark_{t}_{run_id}")
    n = landing_area.write_run(rows.observe(obs, F.max(_marked_value(t, by)).alias("mark")), lake.landing, t, run_id)
    mark = obs.get.get("mark")
    return n, None if mark is None else int(mark)


def saved_marks(lake: Lake, by: str = BY_KEY) -> dict[str, int]:
    df = lake.read_control(f"extract_marks_{by}")
    return {} if df is None else {r["table_name"]: r["mark"] for r in df.collect()}


def save_marks(spark: SparkSession, lake: Lake, marks: dict[str, int], by: str = BY_KEY) -> None:
    rows = sorted(marks.items())
    fields = [("table_name", T.StringType()), ("mark", T.LongType())]
    lake.save_control(f"extract_marks_{by}", _report(spark, rows, fields))


def landing_incremental_extract(
    spark: SparkSession, sources: dict[str, DataFrame], lake: Lake, run_id: str, by: str = BY_KEY
) -> DataFrame:
    """Land rows above each append-only table's saved mark and master tables whole.

    ``by`` says what the marks measure.  A mark table with no new rows writes
    nothing.  Each new mark is saved right after its rows are written; a rerun
    of the same run rewrites the same run folder, so rows are never landed
    twice and none are lost.
    """
    marks = saved_marks(lake, by)
    report = []
    for t in TABLE_NAMES:
        if SPECS[t].mark_column is None:
            n = landing_area.write_run(sources[t], lake.landing, t, run_id)
            report.append((t, None, n, None))
            continue
        previous = marks.get(t)
        rows = sources[t] if previous is None else sources[t].where(_after_mark(t, by, previous))
        if rows.isEmpty():
            report.append((t, previous, 0, previous))
            continue
        n, mark = _land_marked(rows, lake, t, run_id, by)
        if mark is not None:
            marks[t] = mark if previous is None else max(mark, previous)
            save_marks(spark, lake, marks, by)
        report.append((t, previous, n, marks.get(t)))
    return _report(
        spark,
        report,
        [("table_name", T.StringType()), ("previous_mark", T.LongType()), ("rows", T.LongType()),
         ("new_mark", T.LongType())],
    )


def landing_changed_extract(spark: SparkSession, sources: dict[str, DataFrame], lake: Lake, run_id: str) -> DataFrame:
    """Land rows added or edited since the saved update marks; reports times and edited rows.

    A landed row counts as edited if an earlier run landed its key too.  Master
    tables are landed whole, without marks.
    """
    report = landing_incremental_extract(spark, sources, lake, run_id, BY_UPDATE)

    def edited(t: str) -> tuple[str, int | None]:
        key, runs = SPECS[t].key, landing_area.table_runs(spark, lake.landing, t)
        landed = landing_area.read_runs(spark, lake.landing, t, [r for r in runs if r == run_id])
        earlier = landing_area.read_runs(spark, lake.landing, t, [r for r in runs if r < run_id])
        if landed is None or earlier is None:
            return (t, 0)
        return (t, landed.select(key).join(earlier.select(key), key, "left_semi").count())

    counts = for_each_table(edited, [t for t in TABLE_NAMES if SPECS[t].mark_column])
    fields = [("table_name", T.StringType()), ("edited_rows", T.LongType())]

    def as_time(mark: str) -> Column:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.col(mark), epoch).alias(mark)

    return report.join(_report(spark, counts, fields), "table_name", "left").select(
        "table_name", as_time("previous_mark"), "rows", "edited_rows", as_time("new_mark")
    )


# --- bronze and silver -------------------------------------------------------------


def with_lineage(landed: DataFrame, table: str, ingested_at: dt.datetime) -> DataFrame:
    return landed.select(
        *landed.columns,
        F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
        F.lit(table).alias("_source_table"),
        F.lit("landing").alias("_source_layer"),
    )


def bronze_load(spark: SparkSession, lake: Lake, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Read every landing run with declared schemas, add lineage, write bronze snapshots."""
    ingested_at = ingested_at or _utc_now()

    def load(t: str) -> tuple:
        df = landing_area.read_runs(spark, lake.landing, t)
        if df is None:
            return (t, 0, "skipped")
        n = lake.write(with_lineage(df, t, ingested_at), "bronze", t)
        return (t, n, "loaded" if n > 0 else "skipped")

    report = for_each_table(load, TABLE_NAMES)
    return _report(spark, report, [("table_name", T.StringType()), ("rows", T.LongType()), ("status", T.StringType())])


def silver_load(spark: SparkSession, lake: Lake, processed_at: dt.datetime | None = None) -> DataFrame:
    """Clean every bronze table with its table's rules and write silver snapshots."""
    processed_at = processed_at or _utc_now()

    def load(t: str) -> tuple:
        bronze = lake.read("bronze", t)
        if bronze is None:
            return (t, 0, 0)
        obs = Observation(f"silver_in_{t}_{id(bronze)}")
        observed = bronze.observe(obs, F.count(F.lit(1)).alias("rows"))
        cleaned = cleaning.CLEANERS[t](observed).withColumn(
            "_silver_processed_at", F.lit(processed_at).cast("timestamp")
        )
        out = lake.write(cleaned, "silver", t)
        return (t, int(obs.get["rows"]), out)

    report = for_each_table(load, TABLE_NAMES)
    return _report(
        spark, report, [("table_name", T.StringType()), ("rows_in", T.LongType()), ("rows_out", T.LongType())]
    )


def quarantine_load(lake: Lake, orders: DataFrame, customers: DataFrame, restaurants: DataFrame) -> None:
    """Write valid orders, cleaned, to silver and invalid ones to quarantine, with a count per reason."""
    judged = materialize(quality.judge_orders(orders, customers, restaurants))
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    invalid = judged.where(F.col("reason").isNotNull())
    lake.write(cleaning.clean_orders(valid), "silver", "delivery_orders")
    lake.write(invalid, "quarantine", "delivery_orders")
    lake.write(invalid.groupBy("reason").agg(F.count(F.lit(1)).alias("orders")), "quarantine", "order_reasons")


def layouts_load(spark: SparkSession, lake: Lake, extracts: dict[str, DataFrame]) -> None:
    """Write order extracts of several layouts as one bronze table, after a report of their differences."""
    lake.write(cleaning.layout_differences(spark, extracts), "bronze", "order_layouts")
    lake.write(cleaning.conform_layouts(extracts), "bronze", "delivery_orders")


def erasure_load(lake: Lake, customers: DataFrame, addresses: DataFrame) -> None:
    """Write both landed tables without the personal data of departed customers.

    Each table becomes a new bronze snapshot, complete or not at all, so a run
    that was stopped can simply be repeated.  Snapshots and landing files from
    before the erasure still hold the data and must be dropped by whoever keeps them.
    """
    departed = cleaning.departed_customers(customers)
    for t, rows in (("customers", customers), ("addresses", addresses)):
        lake.write(cleaning.erase_personal_data(rows, t, departed), "bronze", t)


# --- gold ----------------------------------------------------------------------------


def silver_warehouse(spark: SparkSession, lake: Lake, load_date: dt.date) -> Warehouse:
    return Warehouse(spark, lambda t: lake.read("silver", t), load_date, cleaned=True)


def read_star(lake: Lake, exclude_run: str | None = None) -> dict[str, DataFrame]:
    star = {t: lake.read("gold", t) for t in STAR_TABLES if t != FACT}
    fact = lake.read_batches("gold", FACT)
    if fact is not None and exclude_run is not None:
        fact = fact.where(F.col("load_run") != F.lit(exclude_run))
    star[FACT] = None if fact is None else fact.drop("load_run")
    return star



CHECKPOINT = "fact_checkpoint"


def save_checkpoint(lake: Lake, batch_orders: DataFrame) -> bool:
    """Save the fact mark of a loaded batch; an empty batch keeps the stored mark."""
    mark = facts.fact_checkpoint(batch_orders).collect()
    if not mark:
        return False
    lake.save_control(CHECKPOINT, batch_orders.sparkSession.createDataFrame(mark))
    return True


def read_checkpoint(lake: Lake) -> tuple[dt.date, int]:
    df = lake.read_control(CHECKPOINT)
    if df is None:
        return facts.DEFAULT_MARK
    r = df.collect()[0]
    return r["last_date"], r["last_id"]


def gold_full_load(spark: SparkSession, lake: Lake, run: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Build and write the calendar, four dimensions and the fact; checkpoint last."""
    w = silver_warehouse(spark, lake, load_date)
    built = full_dimensions(w)
    for_each_table(lambda t: lake.write(built[t], "gold", t), built)
    # The fact looks its keys up in the stored dimensions.
    dims = {t: lake.read("gold", t) for t in built}
    rows = w.fact_rows(facts.number_orders(w.clean("delivery_orders")), dims).select(*facts.FACT_COLUMNS)
    # Files sorted by calendar key let Parquet min/max statistics skip files on date filters.
    lake.replace_batches(rows.sortWithinPartitions("date_key", "order_id"), "gold", FACT, run)
    save_checkpoint(lake, w.clean("delivery_orders"))
    return _fact_batch(lake, rows)


def gold_incremental_load(spark: SparkSession, lake: Lake, run: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Merge dimension history, append facts for new orders, then save the checkpoint.

    A rerun of the same ``run`` ignores its own earlier batch when it decides
    which orders are new and which key comes next, then replaces that batch.
    """
    w = silver_warehouse(spark, lake, load_date)
    prev = read_star(lake, exclude_run=run)
    if prev[FACT] is None:
        prev[FACT] = facts.number_orders(w.clean("delivery_orders").limit(0))
    merged = merged_dimensions(prev, w)
    for_each_table(lambda t: lake.write(merged[t], "gold", t), [t for t in merged if t != "dim_date"])
    dims = {t: lake.read("gold", t) for t in merged}
    appended = new_fact_rows(prev[FACT], dims, w).select(*facts.FACT_COLUMNS)
    fresh = new_orders(prev[FACT], w)
    lake.append_batch(appended.sortWithinPartitions("date_key", "order_id"), "gold", FACT, run)
    save_checkpoint(lake, fresh)
    return _fact_batch(lake, appended, run)


def _fact_batch(lake: Lake, like: DataFrame, run: str | None = None) -> DataFrame:
    """The stored fact (or one batch of it); an empty table reads as no rows."""
    stored = lake.read_batches("gold", FACT)
    if stored is None:
        return like.limit(0)
    if run is not None:
        stored = stored.where(F.col("load_run") == F.lit(run))
    return stored.select(*like.columns)


# --- serving, publishing and audit ---------------------------------------------------


def serving_export(
    spark: SparkSession, lake: Lake, target, batch_size: int = 1000, closed_versions: bool = False
) -> DataFrame:
    """Replace the six star tables in the serving schema.

    History dimensions are exported with their current versions only, unless
    ``closed_versions`` asks for all: facts keep the version they were loaded with.
    """
    target.ensure_schema()
    star = read_star(lake)

    def export(t: str) -> tuple:
        df = star[t]
        if t in HISTORY_DIMENSIONS and not closed_versions:
            df = df.where(F.col("is_current"))
        return (t, target.replace(t, df, batch_size))

    report = for_each_table(export, STAR_TABLES)
    return _report(spark, report, [("table_name", T.StringType()), ("rows", T.LongType())])


def served_facts(target) -> DataFrame:
    """Every exported fact with the customer and restaurant attributes it was loaded with."""
    customers = target.read("dim_customer", "customer_key").select(
        "customer_key",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("district").alias("customer_district"),
        F.col("is_current").alias("customer_current"),
    )
    restaurants = target.read("dim_restaurant", "restaurant_key").select(
        "restaurant_key",
        "category",
        "zone",
        F.col("city").alias("restaurant_city"),
        "commission_rate",
        F.col("is_current").alias("restaurant_current"),
    )
    facts_served = target.read(FACT, "order_key").select("order_id", "status", "total_amount", "customer_key", "restaurant_key")
    described = facts_served.join(customers, "customer_key", "left").join(restaurants, "restaurant_key", "left")
    return described.drop("customer_key", "restaurant_key")


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target_root: str, fmt: str = "parquet", verify: bool = True
) -> DataFrame:
    """Copy every table unchanged to ``<target_root>/<table>``, replacing earlier copies.

    With ``verify`` the reported rows are counted by reading the copies back;
    otherwise they are the rows written.
    """

    def publish(t: str) -> tuple:
        path = f"{target_root.rstrip('/')}/{t}"
        obs = Observation(f"publish_{t}_{abs(hash(path))}")
        rows = tables[t].observe(obs, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("overwrite").format(fmt).options(**files.COMPACT).save(path)
        rows = spark.read.format(fmt).load(path).count() if verify else int(obs.get["rows"])
        return (t, rows)

    report = for_each_table(publish, list(tables))
    return _report(spark, report, [("table_name", T.StringType()), ("rows", T.LongType())])


def publish_layer(spark: SparkSession, lake: Lake, layer: str, target_root: str, verify: bool = True) -> DataFrame:
    """Publish the current snapshot of every table of a lake layer under a second root."""
    if layer == "landing":
        tables = {t: landing_area.read_runs(spark, lake.landing, t) for t in TABLE_NAMES}
    elif layer == "gold":
        tables = read_star(lake)
    else:
        tables = {t: lake.read(layer, t) for t in TABLE_NAMES}
    tables = {t: df for t, df in tables.items() if df is not None}
    return publish_tables(spark, tables, f"{target_root.rstrip('/')}/{layer}", verify=verify)


EXPECTED = {
    "landing": TABLE_NAMES,
    "bronze": TABLE_NAMES,
    "silver": TABLE_NAMES,
    "gold": list(STAR_TABLES),
}


def audit_layers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Which expected tables each layer holds, with their row counts; never fails on a gap."""
    def inspect(item: tuple[str, str]) -> tuple:
        layer, t = item
        if layer == "landing":
            df = landing_area.read_runs(spark, lake.landing, t)
        elif layer == "gold" and t == FACT:
            df = lake.read_batches("gold", FACT)
        else:
            df = lake.read(layer, t)
        return (layer, t, df is not None, None if df is None else df.count())

    report = for_each_table(inspect, [(layer, t) for layer, tables in EXPECTED.items() for t in tables])
    return _report(
        spark,
        report,
        [("layer", T.StringType()), ("table_name", T.StringType()), ("present", T.BooleanType()),
         ("rows", T.LongType())],
    )


# --- whole loads ---------------------------------------------------------------------


def full_refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    lake: Lake,
    run_id: str,
    target=None,
    publish_root: str | None = None,
    load_date: dt.date = LOAD_DATE,
) -> DataFrame:
    """Weekly load: extract, bronze, silver, star and checkpoint, serving export.

    Each layer is published to ``publish_root`` when given.  Returns the fact.
    """
    run = run_id.replace("/", "")
    landing_full_extract(spark, sources, lake, run_id)
    bronze_load(spark, lake)
    silver_load(spark, lake)
    fact = gold_full_load(spark, lake, run, load_date)
    if target is not None:
        serving_export(spark, lake, target)
    if publish_root:
        for layer in ("landing", "bronze", "silver", "gold"):
            publish_layer(spark, lake, layer, publish_root, verify=False)
    return fact


# --- database reload -----------------------------------------------------------------


def bulk_reload(spark: SparkSession, sources: dict[str, DataFrame], target, batch_size: int = 5000) -> DataFrame:
    """Empty the twelve tables (children first), then load the latest rows, parents first.

    A row whose non-null reference names no loaded parent is rejected, and so,
    through the same rule, are its own children.
    """
    latest = {t: cleaning.latest(sources[t], t) for t in TABLE_NAMES}
    target.ensure_schema()
    for t in reversed(TABLE_NAMES):
        target.truncate(t, latest[t])
    report = []
    for order, t in enumerate(TABLE_NAMES, start=1):
        spec = SPECS[t]
        total = Observation(f"reload_total_{t}")
        rows = latest[t].observe(total, F.count(F.lit(1)).alias("rows"))
        for column, parent in spec.references.items():
            pkey = SPECS[parent].key
            loaded = target.read(parent, pkey).select(F.col(pkey).alias("_parent")).withColumn("_ok", F.lit(True))
            rows = rows.join(loaded, F.col(column) == F.col("_parent"), "left").where(
                F.col(column).isNull() | F.col("_ok").isNotNull()
            ).drop("_parent", "_ok")
        n = target.append(t, rows, batch_size)
        report.append((t, order, n, int(total.get["rows"]) - n))
    return _report(
        spark,
        report,
        [("table_name", T.StringType()), ("load_order", T.IntegerType()), ("rows_loaded", T.LongType()),
         ("rows_rejected", T.LongType())],
    )
