"""Ready-to-run jobs of the text operators over a folder of tables.

Each job takes a SparkSession and the folder holding ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``conversations.parquet`` and ``benchmark.parquet``, applies
one operator to every row of its table and returns a DataFrame.  Where texts
would be long, results carry counts and digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    best_fit,
    bpe,
    chats,
    near_copies,
    packing,
    quality,
    ranked_search,
    repeats,
    secrets,
    top_k,
    url_rules,
)
from larder.llm.expressions import sha256_hex
from larder.llm.line_runs import LineRuns
from larder.session import work_folder

# Host, path start and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because three or more documents hold them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    runs = LineRuns(spark, work_folder(spark, "lines"))
    runs.add(documents)
    return runs.clean(documents).select(
        "row.doc_id", "n_lines", "n_dropped", sha256_hex(F.col("kept_text")).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known shape, all spans, and a digest of the known ones."""
    found = F.col("secrets")
    shaped = F.filter(found, lambda s: s["kind"] != "random")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id",
        *(number_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        sha256_hex(listed(shaped)).alias("base_sha256"),
        listed(found).alias("spans"),
    )


def encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_hex(F.array_join("ids", " ")).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(documents, tokenizer_file("byte_bpe_50k.json")).select(
        "row.doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_k.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that no longer log continues."""
    return chats.format_conversations(_table(spark, folder, "conversations"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set, its group of near copies and whether it represents it."""
    return near_copies.near_copies(_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in repeated 35-word passages, and a digest of the rest."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_words", "n_removed", sha256_hex(F.col("kept_text")).alias("kept_sha256")
    )


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in few sequences of up to 2048 tokens, uncut if it fits one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return best_fit.pack_best_fit(documents, tokenizer_file("byte_bpe_50k.json")).select(
        "row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
