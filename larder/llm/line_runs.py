"""Removal of lines that many documents share, against levelled sorted runs.

What is known about lines lies in a folder of runs, each a table of line hashes
sorted by hash with the number of documents that hold the line and the largest
document id among them.  A new batch adds one run to level 0; when a level
holds ``fanout`` runs they are merged into one run of the next level, so n
batches leave about log(n) runs per level and each entry is rewritten once per
level.  A batch is cleaned by joining its lines with the runs and dropping those that
the runs know from enough documents.  Everything is DataFrame operations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.expressions import SPACES, ascii_lower, bind
from larder.session import work_folder
from larder.sources.files import list_dirs

# 96 bits identify a line: hash and check are two independent hash functions.
IDENTITY = ["hash", "check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(SPACES)))


def _identity(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("hash"), F.hash(key).alias("check"))


class LineRuns:
    """Line statistics of all batches added so far, kept under ``folder``.

    Lines whose key has fewer than ``min_chars`` code points are never recorded
    or dropped.  One writer at a time; readers see only complete runs.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 20, fanout: int = 8):
        self.spark, self.folder, self.min_chars, self.fanout = spark, folder.rstrip("/"), min_chars, fanout
        # Runs merged into a higher level stay on disk for readers; this says which count.
        self._live: list[tuple[int, str]] = []
        for level in list_dirs(spark, self.folder):
            self._live += [(int(level.split("-")[1]), run) for run in list_dirs(spark, f"{self.folder}/{level}")]
        replaced = {old for _, run in self._live for old in self._sources(run)}
        self._live = [(level, run) for level, run in self._live if run.split("_")[0] not in replaced]

    @staticmethod
    def _sources(run: str) -> list[str]:
        """The runs a merged run replaces; its name lists them."""
        return run.split("_")[1:]

    def _keys(self, lines: Column) -> Column:
        """The key of each line, null for short ones."""
        return F.transform(
            lines,
            lambda line: F.when(
                F.length(line) >= self.min_chars,
                bind(line_key(line), lambda key: F.when(F.length(key) >= self.min_chars, key)),
            ),
        )

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Each document's distinct long lines: doc, hash, check."""
        # Texts are compared through a hash table, structures one by one.
        keys = F.array_compact(F.array_distinct(self._keys(F.split("text", "\n"))))
        return documents.select("doc", F.inline(F.transform(keys, _identity)))

    def _placed(self, lines: Column) -> Column:
        """The long lines with their places: array of (place, hash, check)."""

        def placed(key: Column, place: Column) -> Column:
            identity = [F.xxhash64(key).alias("hash"), F.hash(key).alias("check")]
            return F.when(key.isNotNull(), F.struct(place.alias("place"), *identity))

        return F.array_compact(F.transform(self._keys(lines), placed))

    def add(self, documents: DataFrame, doc: str = "doc_id", text: str = "text") -> None:
        """Record the lines of a batch as a new run, then merge full levels.

        A row is a document: repeated rows count again.  Null texts hold no line.
        """
        lines = self._lines(documents.select(F.col(doc).alias("doc"), F.col(text).alias("text")))
        tally = lines.groupBy(*IDENTITY).agg(F.count("*").alias("documents"), F.max("doc").alias("last_doc"))
        self._write(tally, 0, [])
        level = 0
        while len(full := [run for at, run in self._live if at == level]) >= self.fanout:
            self._write(self._merged(level), level + 1, full)
            level += 1

    def _write(self, tally: DataFrame, level: int, replaces: list[str]) -> None:
        name = "_".join([uuid.uuid4().hex[:12], *(run.split("_")[0] for run in replaces)])
        tally.sortWithinPartitions(*IDENTITY).write.parquet(f"{self.folder}/level-{level}/{name}")
        self._live = [(at, run) for at, run in self._live if run not in replaces] + [(level, name)]

    def _merged(self, level: int | None = None) -> DataFrame:
        paths = [f"{self.folder}/level-{at}/{run}" for at, run in self._live if level in (None, at)]
        runs = self.spark.read.schema("hash long, check int, documents long, last_doc long").parquet(*paths)
        if len(paths) == 1:
            return runs
        return runs.groupBy(*IDENTITY).agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))

    def clean(
        self, documents: DataFrame, doc: str = "doc_id", text: str = "text", min_documents: int = 3
    ) -> DataFrame:
        """``documents`` without the lines that the runs know from ``min_documents`` or more.

        Such a line stays only in the largest document id that holds it; every
        occurrence within that document stays.  Returns ``row`` (the input
        row), ``kept_text``, ``n_lines`` (before) and ``n_dropped``.  A null or
        empty text is one empty line.  Rows with a null id lose every shared line.
        """
        body = F.coalesce(F.col(text), F.lit(""))
        rows = documents.select(
            F.struct("*").alias("row"), F.col(doc).alias("doc"), F.xxhash64(body).alias("version"), body.alias("text")
        )
        lines = F.split("text", "\n")
        known = self._merged().where(F.col("documents") >= min_documents).drop("documents")
        shared = (
            rows.select("doc", "version", F.inline(self._placed(lines)))
            .join(known, IDENTITY)
            .where(~F.col("doc").eqNullSafe(F.col("last_doc")))
            .groupBy(F.col("doc").alias("owner"), F.col("version").alias("owned"))
            .agg(F.collect_list("place").alias("dropped"))
        )
        # Differences of whole-number arrays take time in proportion to their lengths.
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        left = F.transform(F.array_except("places", "dropped"), lambda place: F.get(F.col("lines"), place))
        return (
            rows.join(shared, F.col("doc").eqNullSafe(F.col("owner")) & (F.col("version") == F.col("owned")), "left")
            .select("row", "dropped", lines.alias("lines"), places.alias("places"))
            .select(
                "row",
                F.size("lines").cast("long").alias("n_lines"),
                F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(left).alias("kept"),
            )
            .select(
                "row",
                F.array_join("kept", "\n").alias("kept_text"),
                "n_lines",
                (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
            )
        )


def drop_shared_lines(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without lines that three or more of them hold, except in the largest id; null texts stay null."""
    spark = documents.sparkSession
    runs = LineRuns(spark, work_folder(spark, "lines"))
    runs.add(documents, doc, text)
    kept = F.when(F.col("row").getField(text).isNotNull(), F.col("kept_text"))
    return runs.clean(documents, doc, text).select(
        *((kept if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns)
    )
