"""Removal of passages that occur more than once, by suffix trees.

A repeated passage is a node of the corpus's suffix tree that lies at least
``window`` words deep.  The tree is built in pieces that fit a task: a suffix
goes by the prefix that ends with its anchor, the 8-word gram of smallest hash
among its first ``window`` words.  Such prefixes have 8 to ``window`` words, and
suffixes that meet at a deep node have the same one.  Anchors that occur once are
dropped before any text moves.  Neighbouring suffixes with one anchor travel as
one stretch of text.  Pieces too large for a task are split further; there the
prefix becomes the whole window, and each part sends every different one once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.words import Words, words_of
from larder.session import work_folder

GRAM = 8
# Bytes of suffixes in one tree, and what a stretch takes besides.
TREE = 1 << 23
STRETCH = 1000


def _anchors(words: Words, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: anchor hashes, and the first and last window that each is the anchor of."""
    grams, span = words.windows(GRAM).view(np.int64), window - GRAM + 1
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first < window:
            yield (np.zeros(0, np.int64),) * 3
            continue
        own = grams[first : last - GRAM + 1]
        views = np.lib.stride_tricks.sliding_window_view(own, span)
        owner = views.argmin(axis=1) + np.arange(len(views))
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        yield own[owner[begins]], begins, np.append(begins[1:], len(views)) - 1


def _anchor_table(rows: DataFrame, window: int) -> DataFrame:
    """``doc``, ``check``, ``anchor`` and ``size`` (bytes of its suffixes) for each stretch of each text."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in words_of(batch.column("text"), lower=False):
                owners, anchors, sizes = [], [], []
                for text, (own, first, last) in enumerate(_anchors(words, window)):
                    start = words.first[text]
                    length = words.end[start + last + window - 1] - words.start[start + first]
                    owners.append(np.full(len(own), at + text))
                    anchors.append(own)
                    sizes.append(length * (last - first + 1) + STRETCH)
                at += len(owners)
                owner = np.concatenate(owners)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").take(pa.array(owner)),
                        batch.column("check").take(pa.array(owner)),
                        pa.array(np.concatenate(anchors)),
                        pa.array(np.concatenate(sizes), pa.int64()),
                    ],
                    ["doc", "check", "anchor", "size"],
                )

    return rows.select("doc", "check", "text").mapInArrow(found, "doc long, check long, anchor long, size long")


def _stretches(marked: DataFrame, window: int) -> DataFrame:
    """The text around every repeated anchor: all windows that belong to it."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {name: [] for name in ("anchor", "part", "parts", "doc", "check", "start", "words")}
            docs, checks = batch.column("doc").to_pylist(), batch.column("check").to_pylist()
            repeated, texts = batch.column("repeated"), batch.column("text")
            at = 0
            for words in words_of(texts, lower=False):
                for anchors, first, last in _anchors(words, window):
                    parts = {x["anchor"]: x["parts"] for x in repeated[at].as_py()}
                    tokens = texts[at].as_py().encode().split()
                    for anchor, begin, end in zip(anchors.tolist(), first.tolist(), last.tolist()):
                        if anchor in parts:
                            out["anchor"].append(anchor)
                            out["parts"].append(parts[anchor])
                            out["part"].append((docs[at] * 31 + checks[at] + begin) % parts[anchor])
                            out["doc"].append(docs[at])
                            out["check"].append(checks[at])
                            out["start"].append(begin)
                            out["words"].append(b" ".join([*tokens[begin : end + window], b""]))
                    at += 1
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))

    return marked.select("doc", "check", "text", "repeated").mapInArrow(
        cut, "anchor long, part int, parts int, doc long, check long, start int, words binary"
    )


def _deep_nodes(texts: Iterable[bytes], window: int) -> Iterator[list[tuple[bytes, int, bytes, int]]]:
    """The suffix tree's nodes at a depth of ``window`` words, each with all suffixes below it.

    Sorted suffixes list the tree's leaves in order, and two neighbours part at
    the depth of the words they share.  A suffix is (its text, bytes of its first
    ``window`` words, the stretch, its first word there).  Words end with a blank.
    """
    suffixes = []
    for text in texts:
        begins = [0, *(np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1).tolist()]
        suffixes += [(text[b:], e - b, text, k) for k, (b, e) in enumerate(zip(begins, begins[window:]))]
    suffixes.sort()
    node = suffixes[:1]
    for (text, depth, _, _), suffix in pairwise(suffixes):
        if not suffix[0].startswith(text[:depth]):
            yield node
            node = []
        node.append(suffix)
    yield node


def _runs(starts: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    ordered = np.unique(starts)
    breaks = np.flatnonzero(np.diff(ordered) > 1)
    return zip(ordered[np.r_[0, breaks + 1]].tolist(), ordered[np.r_[breaks, -1]].tolist())


def _repeats(stretches: DataFrame, window: int) -> DataFrame:
    """Maximal repeats: the first and last window of each; of split groups also each window once, by digest."""

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
        group: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if group and (row["anchor"], row["part"]) != (group[0]["anchor"], group[0]["part"]):
                    yield group
                    group = []
                group.append(row)
        if group:
            yield group

    def in_group(group: list[dict]) -> Iterator[tuple]:
        # Equal stretches are one in the tree, and repeat each other whole.
        places, repeated, split = defaultdict(list), defaultdict(list), group[0]["parts"] > 1
        for row in group:
            places[row["words"]].append((row["doc"], row["check"], row["start"]))
        if len(places) == 1 and len(group) > 1 and not split:
            last = group[0]["words"].count(b" ") - window
            yield from ((doc, check, start, start + last, None) for doc, check, start in next(iter(places.values())))
            return
        for node in _deep_nodes(places, window):
            text, depth, stretch, k = node[0]
            if len(node) > 1 or len(places[stretch]) > 1:
                for _, _, stretch, k in node:
                    repeated[stretch].append(k)
            if split:
                doc, check, start = places[stretch][0]
                yield doc, check, start + k, start + k, blake2b(text[:depth], digest_size=16).digest()
        for stretch, starts in repeated.items():
            for first, last in _runs(starts):
                yield from ((doc, check, start + first, start + last, None) for doc, check, start in places[stretch])

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "check", "first", "last", "node"]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        out: list[tuple] = []
        for group in grouped(batches):
            if len(group) > 1 or group[0]["parts"] > 1:
                out += in_group(group)
            if len(out) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out), kinds)], names)

    together = stretches.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return together.mapInArrow(searched, "doc long, check long, first int, last int, node binary")


def remove_repeats(
    documents: DataFrame, doc: str = "doc_id", text: str = "text", window: int = 35, tree: int = TREE
) -> DataFrame:
    """Every document without the words of windows that also start anywhere else.

    A word goes if any window of ``window`` words that covers it occurs twice or
    more, in this document or another; every occurrence goes.  Windows are
    judged on the input.  Returns ``doc``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the other words joined by one blank) for each row.  Null texts
    have no words.  Rows with the same id and text are separate documents that
    repeat each other.  ``tree`` bounds the bytes of suffixes that one tree holds.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "repeats")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Id and a hash of the text name a row in every scan of the input; without an id, two hashes do.
    rows = documents.select(
        F.col(doc).cast("long").alias("id"),
        F.coalesce(F.col(doc).cast("long"), F.xxhash64(F.lit(1), text)).alias("doc"),
        F.xxhash64(text).alias("check"),
        F.col(text).alias("text"),
    )
    anchors = _anchor_table(rows, window)
    parts = F.ceil(F.col("size") / tree).cast("int")
    repeated = stored(
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .where("n > 1")
        .select("anchor", parts.alias("parts")),
        "anchors",
    )
    marks = (
        anchors.join(repeated, "anchor")
        .groupBy("doc", "check")
        .agg(F.collect_set(F.struct("anchor", "parts")).alias("repeated"))
    )
    distinct_rows = rows.select("doc", "check", "text")
    found = stored(_repeats(_stretches(distinct_rows.join(marks, ["doc", "check"]), window), window), "found")

    # A window of a split group repeats if another part has it too; there is one row per part at most.
    between = (
        found.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.collect_list(F.struct("doc", "check", "first", "last")).alias("leaves"))
        .where(F.size("leaves") > 1)
        .select(F.inline("leaves"))
    )
    runs = (
        found.where(F.col("node").isNull())
        .select("doc", "check", "first", "last")
        .unionByName(between)
        .groupBy("doc", "check")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )

    def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for body, runs in zip(batch.column("text").to_pylist(), batch.column("runs")):
                tokens = (body or "").encode().split()
                if runs.is_valid:
                    edges = np.zeros(len(tokens) + 1, np.int64)
                    first, last = runs.values.flatten()
                    np.add.at(edges, np.asarray(first), 1)
                    np.add.at(edges, np.asarray(last) + window, -1)
                    stays = [t for t, covered in zip(tokens, np.cumsum(edges).tolist()) if not covered]
                else:
                    stays = tokens
                n_words.append(len(tokens))
                n_removed.append(len(tokens) - len(stays))
                kept.append(b" ".join(stays).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc", "n_words", "n_removed", "kept_text"],
            )

    return (
        rows.join(runs, ["doc", "check"], "left")
        .select("id", "text", "runs")
        .mapInArrow(removed, "doc long, n_words long, n_removed long, kept_text string")
    )
