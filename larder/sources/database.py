"""Extracts read straight from the operational database over JDBC.

A table is read in parallel ranges of its numeric key: the key's bounds are
fetched first (one small query), then each range is read by a task of its own.
An incremental extract adds ``key > mark``, which Spark pushes into the
database query, so only new rows travel.  Rows come back with the table's
declared column types.  ``read_database`` gives the loads all tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import SPECS, TABLE_NAMES, extract_schema

KEYS_PER_RANGE = 500_000
# Each range is a connection while it is read; the database must bear them all.
MOST_RANGES = 64


def number_of_ranges(low: int, high: int, keys_per_range: int = KEYS_PER_RANGE, most: int = MOST_RANGES) -> int:
    """How many ranges the keys from ``low`` to ``high`` are read in."""
    return max(1, min(most, -(-(high - low + 1) // keys_per_range)))


def read_ranges(
    spark: SparkSession,
    url: str,
    name: str,
    key: str,
    properties: dict | None = None,
    above: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of the database table ``name`` in ranges of ``key``, a whole number; ``above`` keeps greater keys only."""
    props = dict(properties or {})
    where = f" WHERE {key} > {int(above)}" if above is not None else ""
    bounds = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}{where}", **props)
        .load()
        .first()
    )
    # Times without a zone keep their declared type, so filters on them reach the database.
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=name, fetchsize=str(fetch_size), preferTimestampNTZ="true", **props
    )
    if bounds[0] is not None:
        low, high = int(bounds[0]), int(bounds[1])
        reader = reader.options(
            partitionColumn=key,
            lowerBound=str(low),
            upperBound=str(high + 1),
            numPartitions=str(number_of_ranges(low, high)),
        )
    rows = reader.load()
    return rows if above is None else rows.where(F.col(key) > F.lit(int(above)))


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    source_name: str | None = None,
    above: int | None = None,
) -> DataFrame:
    """Read ``source_name`` (default: the table's own name) with the declared columns of ``table``.

    ``above`` keeps only rows whose extraction key is greater than it.  Columns
    that the database lacks are null.
    """
    spec = SPECS[table]
    rows = read_ranges(spark, url, source_name or table, spec.mark_column or spec.key, properties, above)
    present = {c.lower(): c for c in rows.columns}
    return rows.select(
        *[
            (F.col(present[f.name.lower()]).try_cast(f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in extract_schema(table).fields
        ]
    )


def read_database(
    spark: SparkSession, url: str, properties: dict | None = None, schema: str | None = None
) -> dict[str, DataFrame]:
    """The twelve source tables of a database, as the loads and extracts take them."""
    return {
        t: read_table(spark, url, t, properties, source_name=f"{schema}.{t}" if schema else None) for t in TABLE_NAMES
    }
