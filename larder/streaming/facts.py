"""The order star kept current from landing runs, with the whole history of its dimensions.

Every batch of runs first extends the dimensions: a customer or restaurant is
looked at after each run that touched it (its own row, an address, its category
or zone), and every change of a tracked attribute opens a version.  Then each
order that passes the cleaner's rules for the first time becomes a fact row with
the versions in force after its own run, and is never revised.  All of this is
worked out per run, not per batch, so results and keys are the same for any
number of runs in a batch.

A batch reads its own runs' rows only.  What later batches need is kept in
tables that grow batch by batch: the states of the master tables, the open
versions, and rows of orders that are not loaded yet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import normalize_code, title_words
from larder.operators.dedup import pick_per_key
from larder.operators.keys import key_offset, number_rows
from larder.operators.scd2 import OPEN_END
from larder.operators.versions import RUN, as_of, holds, landed_states, open_versions, spans
from larder.plans import cleaning, facts
from larder.plans.dimensions import CUSTOMER_TRACKED, RESTAURANT_TRACKED
from larder.plans.history import run_date
from larder.plans.pipeline import for_each_table
from larder.session import materialize
from larder.sources.tables import SPECS, extract_schema
from larder.streaming.runs import follow_runs, landed_runs, read_batches, write_batch

FACT = "fact_orders"
# Columns of the master tables that the dimensions are made of.
MASTERS = {
    "zones": ("district", "city"),
    "categories": ("name",),
    "restaurants": ("status", "trade_name", "category_id", "zone_id", "commission_rate"),
    "customers": ("is_active", "name"),
    "addresses": ("customer_id", "is_primary", "starts_on", "city", "state", "district"),
    "couriers": ("name", "vehicle", "zone_id"),
}
# Tables that add to an order without being part of it.
DETAILS = ("payments", "reviews")
TRACKED = {"dim_customer": CUSTOMER_TRACKED, "dim_restaurant": RESTAURANT_TRACKED}


def first_passing_versions(batch: DataFrame) -> DataFrame:
    """Per order, its latest version of the earliest landing run in which that has a positive total."""
    per_run = pick_per_key(batch, ["order_id", "landing_run"], ["updated_at"]).where(F.col("total_amount") > 0)
    rest = [c for c in per_run.columns if c not in ("order_id", "landing_run")]
    first = per_run.groupBy("order_id").agg(F.min(F.struct("landing_run", *rest)).alias("_first"))
    return first.select("order_id", "_first.*").select(*batch.columns)


def known_by(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows on the orders of ``versions``, as far as they had landed by the order's own run."""
    runs = versions.select("order_id", F.col(RUN).alias("_run"))
    return rows.join(runs, "order_id").where(F.col("landing_run") <= F.col("_run")).select(*rows.columns)


class OrderStar:
    """The star under ``folder``, extended by landing runs of the tables that ``read`` returns whole.

    With ``so_far``, an order is judged by its latest version landed up to a run,
    otherwise by what the run itself lands.  Without ``details``, payments,
    reviews and couriers are neither read nor looked up.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        folder: str,
        so_far: bool = False,
        details: bool = True,
    ):
        self.spark, self.read, self.folder, self.so_far, self.details = spark, read, folder, so_far, details
        self.masters = [t for t in MASTERS if details or t != "couriers"]
        self.tables = [*self.masters, "delivery_orders", *(DETAILS if details else ())]

    def drain(self, checkpoint: str, runs_per_batch: int = 1000) -> None:
        """Take in every run that has landed since the last call with this checkpoint."""
        follow_runs(self.spark, landed_runs([self.read(t) for t in self.tables]), self.add, checkpoint, runs_per_batch)

    # --- stored tables ---------------------------------------------------------------

    def _like(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _stored(self, name: str, like: DataFrame, before: int | None = None) -> DataFrame:
        return read_batches(like, f"{self.folder}/{name}", before)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        write_batch(rows, f"{self.folder}/{name}", batch_id)

    def _states(self, table: str, before: int | None = None) -> DataFrame:
        key, none = SPECS[table].key, self.spark.createDataFrame([], extract_schema(table))
        return self._stored(f"states/{table}", landed_states(none, None, key, MASTERS[table]), before)

    def versions(self, dimension: str, before: int | None = None) -> DataFrame:
        """The versions of a history dimension with ``run``, the one that opened each."""
        kinds = {
            "dim_customer": "customer_key long, customer_id long, run string, name string, city string, state string, "
            "district string",
            "dim_restaurant": "restaurant_key long, restaurant_id long, run string, trade_name string, category string, "
            "zone string, city string, commission_rate decimal(5,2)",
            "dim_courier": "courier_key long, courier_id long, run string",
            "dim_payment": "payment_key long, method string, payment_status string, run string",
        }
        return self._stored(dimension, self._like(kinds[dimension]), before)

    def dimension(self, name: str) -> DataFrame:
        """A history dimension with ``valid_from``, ``valid_to`` and ``is_current``."""
        rows = spans(self.versions(name), name.replace("dim_", "") + "_id")
        until = F.coalesce(run_date("until"), F.lit(OPEN_END))
        return rows.select(
            *[c for c in rows.columns if c not in (RUN, "until")],
            run_date(RUN).alias("valid_from"),
            until.alias("valid_to"),
            F.col("until").isNull().alias("is_current"),
        )

    def facts(self) -> DataFrame:
        kinds = dict(self._fact_kinds())
        return self._stored(FACT, self._like(", ".join(f"{c} {k}" for c, k in kinds.items())))

    def _fact_kinds(self) -> list[tuple[str, str]]:
        keys = {c: "long" for c in facts.FACT_COLUMNS if c.endswith(("_key", "_id"))}
        amounts = {c: "decimal(10,2)" for c in ("items_amount", "delivery_fee", "discount", "total_amount")}
        kinds = keys | amounts | {"delivery_minutes": "int", "status": "string", "rating": "decimal(2,1)"}
        return [(c, kinds[c]) for c in facts.FACT_COLUMNS] + [("loaded_run", "string")]

    # --- one batch of runs -----------------------------------------------------------

    def add(self, runs: Sequence[str], batch_id: int) -> None:
        """Take in the rows of ``runs``; a batch that was stopped can be added again."""
        landed = {t: self.read(t).where(F.col("landing_run").between(runs[0], runs[-1])) for t in self.tables}

        def keep_states(table: str) -> None:
            earlier = self._states(table, before=batch_id)
            self._write(landed_states(landed[table], earlier, SPECS[table].key, MASTERS[table]), f"states/{table}", batch_id)

        for_each_table(keep_states, self.masters)
        steps = [self._add_customers, self._add_restaurants]
        if self.details:
            steps += [self._add_couriers, lambda first, b: self._add_payment_kinds(landed["payments"], b)]
        for_each_table(lambda step: step(runs[0], batch_id), steps)
        self._add_facts(landed, batch_id)

    def _open(self, dimension: str, key: str, described: DataFrame, batch_id: int) -> None:
        earlier, sk = self.versions(dimension, before=batch_id), f"{key[:-3]}_key"
        opened = open_versions(described.select(*earlier.columns[1:]), earlier, key, TRACKED[dimension], sk)
        self._write(opened, dimension, batch_id)

    def _add_customers(self, first_run: str, batch_id: int) -> None:
        customers = spans(self._states("customers"), "customer_id")
        addresses = spans(self._states("addresses").select("address_id", RUN, "version.*"), "address_id")
        # An address that moves to another customer touches both.
        before = F.lag("customer_id").over(Window.partitionBy("address_id").orderBy(RUN))
        owners = addresses.select(RUN, F.array("customer_id", before).alias("owners"))
        through_address = owners.select(F.explode("owners").alias("customer_id"), RUN)
        touched = customers.select("customer_id", RUN).unionByName(through_address).where(F.col(RUN) >= first_run).distinct()
        active = as_of(
            touched, customers, "customer_id",
            {"name": F.trim("span.version.name"), "is_active": F.col("span.version.is_active")},
        ).where("is_active")
        on_customer = (F.col("row.customer_id") == F.col("span.customer_id")) & holds("span", F.col("row.run"))
        place = F.struct("span.starts_on", "span.address_id", "span.city", "span.state", "span.district")
        described = (
            active.alias("row")
            .join(addresses.where("is_primary").alias("span"), on_customer, "left")
            .groupBy("row.customer_id", "row.run", "row.name")
            .agg(F.max(F.when(F.col("span.address_id").isNotNull(), place)).alias("place"))
            .select(
                "customer_id", RUN, "name", title_words("place.city").alias("city"), "place.state",
                title_words("place.district").alias("district"),
            )
        )
        self._open("dim_customer", "customer_id", described, batch_id)

    def _add_restaurants(self, first_run: str, batch_id: int) -> None:
        restaurants = spans(self._states("restaurants").select("restaurant_id", RUN, "version.*"), "restaurant_id")
        touched = restaurants.select("restaurant_id", RUN)
        lookups = {}
        for table, key in (("categories", "category_id"), ("zones", "zone_id")):
            lookups[key] = spans(self._states(table), key)
            changed = lookups[key].select(key, RUN).where(F.col(RUN) >= first_run)
            users = changed.alias("row").join(
                restaurants.alias("span"), (F.col(f"row.{key}") == F.col(f"span.{key}")) & holds("span", F.col("row.run"))
            )
            touched = touched.unionByName(users.select("span.restaurant_id", "row.run"))
        touched = touched.where(F.col(RUN) >= first_run).distinct()
        own = {c: F.col(f"span.{c}") for c in MASTERS["restaurants"]} | {"trade_name": F.trim("span.trade_name")}
        described = as_of(touched, restaurants, "restaurant_id", own).where(normalize_code("status") == "ACTIVE")
        described = as_of(described, lookups["category_id"], "category_id", {"category": F.col("span.version.name")})
        place = {"zone": F.col("span.version.district"), "city": F.col("span.version.city")}
        self._open("dim_restaurant", "restaurant_id", as_of(described, lookups["zone_id"], "zone_id", place), batch_id)

    def _add_members(self, dimension: str, seen: DataFrame, keys: list[str], batch_id: int) -> None:
        """Number the members that no earlier batch has seen, by the run that first landed them."""
        sk, earlier = f"{dimension[4:]}_key", self.versions(dimension, before=batch_id)
        new = seen.join(earlier, keys, "left_anti").groupBy(*keys).agg(F.min(RUN).alias(RUN))
        self._write(number_rows(new, [RUN, *keys], sk, start=key_offset(earlier, sk)), dimension, batch_id)

    def _add_couriers(self, first_run: str, batch_id: int) -> None:
        landed = self._states("couriers").where(F.col(RUN) >= first_run)
        self._add_members("dim_courier", landed.select("courier_id", RUN), ["courier_id"], batch_id)

    def _add_payment_kinds(self, payments: DataFrame, batch_id: int) -> None:
        kinds = payments.where("amount > 0").select(
            normalize_code("method").alias("method"),
            normalize_code("payment_status").alias("payment_status"),
            F.col("landing_run").alias(RUN),
        )
        self._add_members("dim_payment", kinds, ["method", "payment_status"], batch_id)

    def _passing(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """New orders as they first pass the cleaner's rules, with the run after which they do."""
        if not self.so_far:
            return first_passing_versions(orders).withColumn(RUN, F.col("landing_run"))
        columns = [c for c in orders.columns if c not in ("order_id", "updated_at", "landing_run")]
        like = landed_states(orders, None, "order_id", columns)
        states = landed_states(orders, self._stored("waiting/delivery_orders", like, batch_id), "order_id", columns)
        states = materialize(states)
        passing = states.where("version.total_amount > 0")
        self._write(states.join(passing, "order_id", "left_anti"), "waiting/delivery_orders", batch_id)
        first = passing.groupBy("order_id").agg(F.min(F.struct(RUN, "version")).alias("first"))
        return first.select("order_id", "first.version.*", f"first.{RUN}").select(*orders.columns, RUN)

    def _add_facts(self, landed: dict[str, DataFrame], batch_id: int) -> None:
        loaded = read_batches(self.facts(), f"{self.folder}/{FACT}", batch_id)
        new = landed["delivery_orders"].join(loaded.select("order_id"), "order_id", "left_anti")
        orders = materialize(self._passing(new.select(*landed["delivery_orders"].columns), batch_id))
        cleaned = cleaning.fill_delivery_minutes(
            cleaning.conform_orders(orders.withColumn("status", normalize_code("status")))
        )
        rows = number_rows(cleaned, [RUN, "order_id"], "order_key", start=key_offset(loaded, "order_key"))
        for name in ("customer", "restaurant"):
            spanned = spans(self.versions(f"dim_{name}"), f"{name}_id")
            rows = as_of(rows, spanned, f"{name}_id", {f"{name}_key": F.col(f"span.{name}_key")})
        if self.details:
            rows = self._with_details(rows, orders, landed, loaded, batch_id)
        rows = rows.withColumn("date_key", facts.calendar_key("ordered_at")).withColumn("loaded_run", F.col(RUN))
        kinds = self._fact_kinds()
        missing = {c: F.lit(None) for c, _ in kinds if c not in rows.columns}
        rows = rows.withColumns(missing) if missing else rows
        self._write(rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in kinds]), FACT, batch_id)

    def _with_details(self, rows, orders, landed, loaded, batch_id: int) -> DataFrame:
        """Add courier key, payment key and rating, each as landed by the order's own run."""
        known = {}
        for table, columns in (("payments", facts.PAYMENT_COLUMNS), ("reviews", facts.REVIEW_COLUMNS)):
            waiting = self._stored(f"waiting/{table}", landed[table], batch_id)
            known[table] = cleaning.clean(known_by(landed[table].unionByName(waiting), orders), table, columns)
            # Rows of orders that are still to come; later ones of loaded orders change nothing.
            left = landed[table].join(loaded.select("order_id"), "order_id", "left_anti")
            self._write(left.join(orders.select("order_id"), "order_id", "left_anti"), f"waiting/{table}", batch_id)
        couriers = spans(self.versions("dim_courier"), "courier_id")
        kinds = self.versions("dim_payment").drop(RUN)
        return (
            as_of(rows, couriers, "courier_id", {"courier_key": F.col("span.courier_key")})
            .join(facts.latest_payment_per_order(known["payments"]), "order_id", "left")
            .join(kinds, ["method", "payment_status"], "left")
            .join(facts.latest_review_per_order(known["reviews"]), "order_id", "left")
        )


def orders_with_history(star: OrderStar) -> DataFrame:
    """Every loaded order with the restaurant and customer attributes in force when it was loaded."""
    restaurants = star.versions("dim_restaurant").select(
        "restaurant_key", "category", "zone", F.col("city").alias("restaurant_city"), "commission_rate"
    )
    customers = star.versions("dim_customer").select(
        "customer_key", *[F.col(c).alias(f"customer_{c}") for c in ("city", "state", "district")]
    )
    described = star.facts().join(restaurants, "restaurant_key", "left").join(customers, "customer_key", "left")
    return described.select(
        "order_id", "loaded_run", "status", "total_amount", "category", "zone", "restaurant_city", "commission_rate",
        "customer_city", "customer_state", "customer_district",
    )
