"""Small file-system helpers on Hadoop's FileSystem API (any Hadoop URI works)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Writer options of stored tables: smaller files than by Spark's default.  Version 2 stores rising
# keys and times as differences, which are also faster to write and read.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (recursively) holds at least one non-empty data file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")) and st.getLen() > 0:
            return True
    return False


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder and all in it.  Callers pass only what they wrote themselves in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
