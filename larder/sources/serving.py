"""Serving targets: where the star (and reloaded source tables) are exported.

``JdbcTarget`` writes to a database schema through Spark's JDBC writer from
the executors, in batches, replacing tables (truncate and insert when the
table exists).  ``FolderTarget`` keeps the same interface over a folder of
tables, for deployments that serve from files and for environments without a
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.sources import files
from larder.sources.database import read_ranges


def _observed(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


class FolderTarget:
    """A schema of tables stored as folders ``<root>/<schema>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "analytics", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    def path(self, table: str) -> str:
        return f"{self.root}/{self.schema}/{table}"

    def ensure_schema(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.schema}")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(p)

    def replace(self, table: str, df: DataFrame, batch_size: int = 1000) -> int:
        out, obs = _observed(df, f"serve_{table}")
        out.write.mode("overwrite").format(self.fmt).options(**files.COMPACT).save(self.path(table))
        return int(obs.get["rows"])

    def truncate(self, table: str, like: DataFrame) -> None:
        like.limit(0).write.mode("overwrite").format(self.fmt).save(self.path(table))

    def append(self, table: str, df: DataFrame, batch_size: int = 5000) -> int:
        out, obs = _observed(df, f"append_{table}")
        out.write.mode("append").format(self.fmt).options(**files.COMPACT).save(self.path(table))
        return int(obs.get["rows"])

    def read(self, table: str, key: str | None = None) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(table))


class JdbcTarget:
    """A database schema reached through JDBC (the driver jar must be on the classpath)."""

    def __init__(self, spark: SparkSession, url: str, schema: str = "analytics", properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _execute(self, sql: str) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            stmt.execute(sql)
            stmt.close()
        finally:
            conn.close()

    def ensure_schema(self) -> None:
        if self.schema:
            self._execute(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")

    def replace(self, table: str, df: DataFrame, batch_size: int = 1000) -> int:
        out, obs = _observed(df, f"serve_{table}")
        (
            out.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", batch_size)
            .jdbc(self.url, self.qualified(table), properties=self.properties)
        )
        return int(obs.get["rows"])

    def truncate(self, table: str, like: DataFrame) -> None:
        (
            like.limit(0)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("cascadeTruncate", "true")
            .jdbc(self.url, self.qualified(table), properties=self.properties)
        )

    def append(self, table: str, df: DataFrame, batch_size: int = 5000) -> int:
        out, obs = _observed(df, f"append_{table}")
        out.write.mode("append").option("batchsize", batch_size).jdbc(
            self.url, self.qualified(table), properties=self.properties
        )
        return int(obs.get["rows"])

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """The table's rows, read in parallel ranges of the whole number ``key`` if it is given."""
        if key is None:
            return self.spark.read.jdbc(self.url, self.qualified(table), properties=self.properties)
        return read_ranges(self.spark, self.url, self.qualified(table), key, self.properties)
