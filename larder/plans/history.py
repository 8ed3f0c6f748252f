"""Restaurant dimension history rebuilt from the whole landing history in one plan.

Replaying every landing run through the type-2 merge one run at a time costs
one Spark job per run.  The same result follows from a closed form, because a
restaurant's source row changes only at the runs that landed a row for it:

1. for every restaurant and each of its landing runs, the state as of that
   run is the latest version (greatest ``updated_at``, then ``landing_run``)
   among its rows landed so far - a running maximum over a window partitioned
   by restaurant;
2. only active states feed the dimension; an active state opens a version
   when it is the restaurant's first or its tracked values differ, null-safely,
   from the previous active state (an inactive run changes nothing);
3. each version runs from the date of its run to the start of the next
   version, the last one to 9999-12-31;
4. keys follow the merge's numbering rule applied run after run: ascending
   run, changed restaurants before new ones, then restaurant id.

The result equals replaying ``scd2_merge`` over every run (the tests check
this against the step-by-step replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import normalize_code
from larder.operators import number_rows
from larder.operators.scd2 import OPEN_END
from larder.plans.dimensions import RESTAURANT_TRACKED, latest_lookup

DIM_COLUMNS = [
    "restaurant_key",
    "restaurant_id",
    "trade_name",
    "category",
    "zone",
    "city",
    "commission_rate",
    "valid_from",
    "valid_to",
    "is_current",
]


def run_date(c: str = "landing_run"):
    """Date of a landing run stamp 'yyyy/MM/dd/HHmmss'."""
    return F.to_date(F.substring(F.col(c), 1, 10), "yyyy/MM/dd")


def restaurant_history(restaurants: DataFrame, categories: DataFrame, zones: DataFrame) -> DataFrame:
    """Every version of the restaurant dimension after replaying all landing runs in order."""
    fields = ["status", "trade_name", "category_id", "zone_id", "commission_rate"]
    packed = F.struct("updated_at", "landing_run", *fields)
    so_far = Window.partitionBy("restaurant_id").orderBy("landing_run").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = (
        restaurants.select("restaurant_id", F.col("landing_run").alias("run"), F.max(packed).over(so_far).alias("s"))
        .dropDuplicates(["restaurant_id", "run"])
        .select("restaurant_id", "run", *[F.col("s")[f].alias(f) for f in fields])
        .where(normalize_code("status") == "ACTIVE")
    )
    cats = latest_lookup(categories, "category_id", category="name")
    zs = latest_lookup(zones, "zone_id", zone="district", city="city")
    states = (
        states.join(cats, "category_id", "left")
        .join(zs, "zone_id", "left")
        .select("restaurant_id", "run", F.trim("trade_name").alias("trade_name"), "category", "zone", "city",
                "commission_rate")
    )
    by_run = Window.partitionBy("restaurant_id").orderBy("run")
    first = F.lag("run").over(by_run).isNull()
    differs = F.lit(False)
    for c in RESTAURANT_TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(by_run))
    opened = states.withColumn("_first", first).withColumn("_differs", differs).where(
        F.col("_first") | F.col("_differs")
    )
    nxt = F.lead("run").over(by_run)
    versions = opened.select(
        "restaurant_id",
        "trade_name",
        "category",
        "zone",
        "city",
        "commission_rate",
        run_date("run").alias("valid_from"),
        F.coalesce(F.to_date(F.substring(nxt, 1, 10), "yyyy/MM/dd"), F.lit(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "run",
        "_first",
    )
    keyed = number_rows(versions, ["run", "_first", "restaurant_id"], "restaurant_key")
    return keyed.select(*DIM_COLUMNS)
