"""Lake layers (bronze, silver, gold) stored as immutable snapshots.

Each write of a table goes to a new folder ``<root>/<layer>/<table>/snapshot=<stamp>``
and readers take the newest complete one (it has ``_SUCCESS``).  A job never
overwrites the path it reads from, a failed write leaves the previous snapshot
current, and no transaction log is needed for a single writer per table.
Appended tables (the order fact) are snapshots partitioned by load run: a load
adds its batch to the current snapshot by dynamic partition overwrite, so that a
retry replaces only its own batch, and a full load writes a new snapshot.
A snapshot may also be a list of data folders, so that a load can add rows or
replace a few blocks of keys and leave all other files where they are.
Small control records (extract marks, the fact checkpoint) live under
``<root>/_control``.

Replaced snapshots stay until ``expire`` finds them neither among the newest nor
held by a reader.  Only what this ``Lake`` object wrote itself is deleted then.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.sources import files

LAYERS = ("landing", "bronze", "silver", "gold")
_PREFIX = "snapshot="
# Ends the name of a snapshot that lists data folders instead of holding data.
_LISTED = "-list"
BLOCK = "_block"


def new_stamp(writer: str = "") -> str:
    """A snapshot name that sorts by time, ending with the name of its writer if given."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + writer


def block_of(key: str, size: int) -> Column:
    """Number of the block that holds a whole-number key."""
    return F.call_function("div", F.col(key), F.lit(size))


class Lake:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: set[str] = set()

    # --- paths -----------------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def snapshots(self, layer: str, table: str) -> list[str]:
        base = self.table_path(layer, table)
        names = [n for n in files.list_dirs(self.spark, base) if n.startswith(_PREFIX)]
        return [n for n in sorted(names) if files.exists(self.spark, f"{base}/{n}/_SUCCESS")]

    def current_path(self, layer: str, table: str, without: str | None = None) -> str | None:
        """Newest snapshot, leaving out those of the writer ``without``."""
        snaps = [n for n in self.snapshots(layer, table) if without is None or not n.endswith(without)]
        return f"{self.table_path(layer, table)}/{snaps[-1]}" if snaps else None

    # --- snapshot tables -------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str, stamp: str | None = None) -> int:
        """Write ``df`` as a new snapshot; returns the number of rows written."""
        stamp = stamp or new_stamp()
        obs = Observation(f"{layer}_{table}_{stamp}")
        path = f"{self.table_path(layer, table)}/{_PREFIX}{stamp}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(self.fmt).options(**files.COMPACT).save(path)
        self._written.add(path)
        return int(obs.get["rows"])

    def read(self, layer: str, table: str, without: str | None = None) -> DataFrame | None:
        path = self.current_path(layer, table, without)
        return None if path is None else self._load(self._folders(path))

    def read_snapshot(self, layer: str, table: str, name: str) -> DataFrame:
        """One of ``snapshots``, current or not."""
        return self._load(self._folders(f"{self.table_path(layer, table)}/{name}"))

    def _load(self, folders: list[str]) -> DataFrame:
        return self.spark.read.format(self.fmt).load(folders)

    def _folders(self, snapshot: str) -> list[str]:
        """The data folders of a snapshot, itself unless it is a list."""
        if not snapshot.endswith(_LISTED):
            return [snapshot]
        base = snapshot.rsplit("/", 1)[0]
        return [f"{base}/{r['value']}" for r in self.spark.read.text(snapshot).collect()]

    def _write_list(self, layer: str, table: str, folders: list[str]) -> None:
        base = self.table_path(layer, table)
        path = f"{base}/{_PREFIX}{new_stamp(_LISTED)}"
        names = [(f.removeprefix(f"{base}/"),) for f in folders]
        self.spark.createDataFrame(names, "value string").coalesce(1).write.text(path)
        self._written.add(path)

    # --- tables changed in part ---------------------------------------------------
    def add_rows(self, df: DataFrame, layer: str, table: str, load: str) -> int:
        """Add ``df`` to a table without touching its other files; a repeated ``load`` replaces its own rows."""
        current, name = self.current_path(layer, table), f"data/{new_stamp()}-{load}"
        kept = [] if current is None else [f for f in self._folders(current) if not f.endswith(f"-{load}")]
        path = f"{self.table_path(layer, table)}/{name}"
        obs = Observation(f"{layer}_{table}_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).options(**files.COMPACT).save(path)
        self._written.add(path)
        self._write_list(layer, table, [*kept, path])
        return int(obs.get["rows"])

    def blocks(self, layer: str, table: str) -> dict[int, str] | None:
        """The data folder of each block of keys; None for a table that is not stored in blocks."""
        current = self.current_path(layer, table)
        folders = [] if current is None else self._folders(current)
        if any(f"/{BLOCK}=" not in f for f in folders):
            return None
        return {int(f.rsplit("=", 1)[1]): f for f in folders}

    def read_blocks(self, layer: str, table: str, wanted: set[int]) -> DataFrame | None:
        """The rows of some blocks, or the whole table if it is not stored in blocks; None without any."""
        blocks = self.blocks(layer, table)
        if blocks is None:
            return self.read(layer, table)
        folders = [f for b, f in blocks.items() if b in wanted]
        return self._load(folders) if folders else None

    def replace_blocks(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        key: str,
        size: int,
        wanted: set[int],
        settle: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Store ``df`` in place of the blocks ``wanted``; a block holds the keys with the same quotient by ``size``.

        A table that was not stored in blocks is replaced whole.  ``settle`` gets
        the rows when those of each block are already together, so that grouping
        them by ``BLOCK`` and more moves none again; it must return ``BLOCK`` too.
        """
        kept = {b: f for b, f in (self.blocks(layer, table) or {}).items() if b not in wanted}
        path = f"{self.table_path(layer, table)}/data/{new_stamp()}"
        rows = df.withColumn(BLOCK, block_of(key, size)).repartition(BLOCK)
        rows = rows if settle is None else settle(rows)
        rows.write.partitionBy(BLOCK).format(self.fmt).options(**files.COMPACT).save(path)
        self._written.add(path)
        new = [f"{path}/{n}" for n in files.list_dirs(self.spark, path) if n.startswith(f"{BLOCK}=")]
        if not kept and not new:
            # An empty table still has columns.
            new = [f"{path}/none"]
            rows.drop(BLOCK).limit(0).write.format(self.fmt).save(new[0])
        self._write_list(layer, table, [*kept.values(), *new])

    # --- retention ------------------------------------------------------------------
    def hold(self, reader: str, layer: str, table: str, snapshot: str | None) -> None:
        """Record that ``reader`` still needs a snapshot of a table, or with None that it needs none."""
        record = self.spark.createDataFrame([(snapshot,)], "snapshot string")
        self.write(record.coalesce(1), "_control", f"readers/{layer}/{table}/{reader}")

    def held(self, layer: str, table: str) -> set[str]:
        """Snapshots that some reader holds."""
        folder = f"readers/{layer}/{table}"
        readers = files.list_dirs(self.spark, self.table_path("_control", folder))
        return {self.read("_control", f"{folder}/{r}").first()["snapshot"] for r in readers} - {None}

    def expirable(self, layer: str, table: str, keep: int = 3) -> list[str]:
        """Snapshots that are not among the newest ``keep`` and that no reader holds, oldest first."""
        held = self.held(layer, table)
        return [name for name in self.snapshots(layer, table)[: -max(1, keep)] if name not in held]

    def expire(self, layer: str, table: str, keep: int = 3) -> list[str]:
        """Delete the files that only ``expirable`` snapshots use; returns the names of the snapshots now gone.

        Files that another run wrote are left alone: their snapshots stay in
        ``expirable``, for whoever owns the storage.  A snapshot's own entry goes
        first, so a stop leaves unused files but never half a snapshot.
        """
        base, gone = self.table_path(layer, table), self.expirable(layer, table, keep)
        gone = [name for name in gone if f"{base}/{name}" in self._written]
        kept = [name for name in self.snapshots(layer, table) if name not in gone]
        used = {f for name in kept for f in self._folders(f"{base}/{name}")}
        unused = {f for name in gone for f in self._folders(f"{base}/{name}")} - used
        for path in [f"{base}/{name}" for name in gone] + sorted(unused):
            if any(path == own or path.startswith(f"{own}/") for own in self._written):
                files.delete(self.spark, path)
        return gone

    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    # --- appended tables -------------------------------------------------------
    def append_batch(self, df: DataFrame, layer: str, table: str, run: str, column: str = "load_run") -> int:
        """Write ``df`` as the batch ``run`` of an appended table, replacing only that batch."""
        current = self.current_path(layer, table)
        if current is None:
            return self.replace_batches(df, layer, table, run, column)
        obs = Observation(f"{layer}_{table}_{run}")
        out = df.withColumn(column, F.lit(run)).observe(obs, F.count(F.lit(1)).alias("rows"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .format(self.fmt)
            .options(**files.COMPACT)
            .save(current)
        )
        return int(obs.get["rows"])

    def replace_batches(self, df: DataFrame, layer: str, table: str, run: str, column: str = "load_run") -> int:
        """Replace every batch of an appended table with ``df`` as batch ``run``, in a new snapshot."""
        path = f"{self.table_path(layer, table)}/{_PREFIX}{new_stamp()}"
        obs = Observation(f"{layer}_{table}_{run}_all")
        out = df.withColumn(column, F.lit(run)).observe(obs, F.count(F.lit(1)).alias("rows"))
        out.write.mode("overwrite").partitionBy(column).format(self.fmt).options(**files.COMPACT).save(path)
        return int(obs.get["rows"])

    def read_batches(self, layer: str, table: str) -> DataFrame | None:
        path = self.current_path(layer, table)
        if path is None or not files.has_data_files(self.spark, path):
            return None
        return self.spark.read.format(self.fmt).load(path)

    # --- control records -------------------------------------------------------
    def save_control(self, name: str, df: DataFrame) -> None:
        self.write(df.coalesce(1), "_control", name)

    def read_control(self, name: str) -> DataFrame | None:
        return self.read("_control", name)
