"""Packing of documents into token sequences of fixed length: concatenate and cut.

A first pass encodes every document once, stores its ids and its place within
its partition; the partitions' token totals are summed up to global offsets.  A
second pass cuts each document at the multiples of the sequence length.  Only
the last sequence can be short, and no document moves between machines.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.bpe import byte_alphabet
from larder.session import work_folder

# How a byte-level tokenizer splits text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space as that pattern sees it.  It backtracks over every character of a run,
# which fails from about a million on, so longer runs than this are cut out first.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class ByteLevelTokenizer:
    """The byte-level tokenizer of a JSON file, for texts with white space of any length."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = {c: b for b, c in enumerate(byte_alphabet())}
        # Ids follow the priority of merges.
        vocabulary = spec["model"]["vocab"].items()
        self.ranks = {bytes(value[c] for c in t): i for t, i in vocabulary if t not in self.special}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special
        )
        self.width = np.uint16 if self.encoding.n_vocab <= 1 << 16 else np.uint32

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """Merges a text as one piece."""
        return tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str, end_id: int) -> np.ndarray:
        """The ids of ``text``, then ``end_id``, in 16 bits each where they fit, else in 32."""
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            end = run.end()
            # The last blank of a run belongs to the word after it.
            if end < len(text) and not text.startswith(tuple(self.special), end):
                end -= 1
            parts.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            parts.append(np.array(self.unsplit.encode_ordinary(text[run.start() : end])))
            at = end
        parts.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate([*parts, [end_id]]).astype(self.width)


def _encode(rows: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``row``, ``part``, ``before`` (tokens ahead in the part), ``n`` and ``ids`` (16 or 32 bits each)."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelTokenizer(tokenizer)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.ids(text or "", end_id) for text in batch.column("body").to_pylist()]
            n = np.array([len(i) for i in ids], np.int64)
            starts = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(np.full(len(n), part, np.int32)),
                    pa.array(starts),
                    pa.array(n),
                    pa.array([i.tobytes() for i in ids], pa.binary()),
                ],
                ["row", "part", "before", "n", "ids"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"row {kind}, part int, before long, n long, ids binary")


def pack(
    documents: DataFrame, tokenizer: str, text: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Every document is its text's ids and ``end_id``; a null text counts as
    empty, so no document is without a token.  Returns ``row`` (the input row
    without its text), ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences have no gaps and all but the last
    are full.  The encoded documents are kept in the session's work folder.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("body")
    )
    store = work_folder(spark, "tokens")
    _encode(rows, tokenizer, end_id).write.option("compression", "zstd").parquet(store)
    tokens = spark.read.parquet(store)

    # One row of two numbers per partition of the first pass, so small at any size.
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(upto), F.lit(0)).alias("base"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, size, place, data = [], [], [], [], []
            sizes = batch.column("n").to_pylist()
            for i, (first, n, ids) in enumerate(zip(batch.column("first").to_pylist(), sizes, batch.column("ids"))):
                raw = ids.as_buffer()
                values = np.frombuffer(raw, np.uint16 if len(raw) == 2 * n else np.uint32).astype("<u4")
                at = 0
                while at < n:
                    piece = min(n - at, length - (first + at) % length)
                    owner.append(i)
                    start.append(at)
                    size.append(piece)
                    place.append(first + at)
                    data.append(values[at : at + piece].tobytes())
                    at += piece
            places, owners = np.array(place, np.int64), pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(owners),
                    pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(data, pa.binary()),
                    batch.column("n").take(owners),
                    pa.array(places // length),
                    pa.array(places % length),
                ],
                ["row", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = tokens.schema["row"].dataType.simpleString()
    return (
        tokens.join(F.broadcast(offsets), "part")
        .select("row", (F.col("base") + F.col("before")).alias("first"), "n", "ids")
        .mapInArrow(
            cut,
            f"row {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
        )
    )
