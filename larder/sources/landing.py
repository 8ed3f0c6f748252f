"""The landing area: one header CSV folder per table and extraction run.

Layout: ``<landing>/<table>/<yyyy>/<MM>/<dd>/<HHmmss>/part-*.csv.gz``.  A run
writes only its own folder, so earlier runs are never touched and a rerun of
the same run replaces its own files.  One explicit CSV dialect is used for
writing and reading so that text round-trips exactly: quotes are doubled,
fields may span lines, leading and trailing spaces are kept, null is an empty
unquoted field and the empty string a quoted one, decimals keep their scale and
times their microseconds.  Reads always apply the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.sources import files
from larder.sources.tables import SPECS, extract_schema

RUN_ID_FORMAT = "yyyy/MM/dd/HHmmss"
# Read-side marker that never occurs in data, so that only unquoted empty
# fields are null while quoted empty fields stay empty strings.
_NEVER = "\u0001"
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Text takes several times the room of the tables it comes from, so the files are compressed, at
# gzip's fastest level: the default one takes longer than writing the text itself.
WRITE_OPTIONS = dict(_COMMON, **_TIME_FORMATS, compression="gzip", **{"zlib.compress.level": "BEST_SPEED"})
# Without given formats Spark reads these times by its own, faster parser.
READ_OPTIONS = dict(_COMMON, multiLine="true", nullValue=_NEVER, mode="FAILFAST")


def run_path(landing: str, table: str, run_id: str) -> str:
    return f"{landing.rstrip('/')}/{table}/{run_id.strip('/')}"


def write_run(df: DataFrame, landing: str, table: str, run_id: str, files_hint: int | None = None) -> int:
    """Write one table's extract for ``run_id``; returns the number of rows written.

    ``multiLine`` CSV cannot be split when read, so many files are written
    (one per task, or ``files_hint``) to keep later reads parallel.
    """
    obs = Observation(f"landing_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if files_hint:
        out = out.repartition(files_hint)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(run_path(landing, table, run_id))
    return int(obs.get["rows"])


def table_runs(spark: SparkSession, landing: str, table: str) -> list[str]:
    """Run ids landed for ``table``, ascending."""
    base = f"{landing.rstrip('/')}/{table}"
    runs = []
    for y in files.list_dirs(spark, base):
        for m in files.list_dirs(spark, f"{base}/{y}"):
            for d in files.list_dirs(spark, f"{base}/{y}/{m}"):
                for t in files.list_dirs(spark, f"{base}/{y}/{m}/{d}"):
                    runs.append(f"{y}/{m}/{d}/{t}")
    return sorted(runs)


def read_runs(spark: SparkSession, landing: str, table: str, runs: list[str] | None = None) -> DataFrame | None:
    """All (or the given) landing runs of a table with its declared schema; None when nothing landed."""
    runs = table_runs(spark, landing, table) if runs is None else runs
    paths = [run_path(landing, table, r) for r in runs if files.has_data_files(spark, run_path(landing, table, r))]
    if not paths:
        return None
    return spark.read.schema(extract_schema(table)).options(**READ_OPTIONS).csv(paths)


def run_id_now() -> str:
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).strftime("%Y/%m/%d/%H%M%S")
