"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept.  Between stages the documents
are written as Parquet, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.jobs import tokenizer_file
from larder.llm.line_runs import drop_shared_lines
from larder.llm.near_copies import drop_near_copies
from larder.llm.packing import pack
from larder.llm.quality import keep_good
from larder.llm.secrets import redact
from larder.session import work_folder


def _counted(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars`` as the length of the text now."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _counted(drop_shared_lines(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return _counted(redact(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences: the pieces of each document with their ids and places."""
    return pack(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json")).select(
        "row.doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-copy dedup", without_near_copies),
    ("secret masking", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
