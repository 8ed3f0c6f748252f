"""Compare a Spark job's rows with its reference SQL run in DuckDB.

Used by the test-suite: both sides read the same raw tables (DuckDB through
views named after the tables) and their rows are compared as multisets after
normalising types (decimals and doubles rounded, dates and times as text).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from larder.sources.tables import TABLE_NAMES


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalise(rows: Iterable[Iterable], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, root: str, tables: Iterable[str] = TABLE_NAMES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(df: DataFrame, sql: str, root: str, digits: int = 6, show: int = 5) -> str | None:
    """None when the rows agree, else a short description of the difference."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, ref_rows = duckdb_rows(sql, root)
    if cols != df.columns:
        return f"columns differ: spark={df.columns} reference={cols}"
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows; "
        f"only in spark: {only_a}; only in reference: {only_b}"
    )
