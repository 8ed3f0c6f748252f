"""The prefix tree of all conversations: how many share each beginning, and what that saves.

Conversations are sorted by the digests of their turns and dealt by range to
shards, so the conversations below a node are neighbours, and nearly every node
lies within one shard.  Only nodes that the borders between shards cut through
do not: they form a skeleton, known from the number of turns that the two
conversations at each border have in common.  Those few numbers go to every
task.  Each task finishes its own nodes in one pass over its conversations and
hands on its part of every skeleton node; the parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.expressions import words_of
from larder.session import materialize, work_folder

# Node rows handed to Spark at once.
ROWS = 10_000
NODE = (
    "conv_id long, depth long, parent_conv_id long, parent_top int, top int, shard int, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string"
)
NAMES = [column.split()[0] for column in NODE.split(", ")]


class Node:
    """A node whose conversations are being read, as far as this shard holds them."""

    __slots__ = ("begun", "words", "convs", "least", "children", "leaves", "saved", "inner", "ends", "waiting")

    def __init__(self, words: int, begun: bool):
        self.words, self.begun, self.inner = words, begun, False
        self.convs, self.children, self.leaves, self.saved = 0, 0, 0, 0
        self.least: int | None = None
        self.ends: list[int] = []
        self.waiting: list[list] = []

    def count(self, convs: int, least: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


class Shard:
    """The nodes of one shard's conversations, read in the order of their turns.

    ``borders`` has, for every shard that is not empty, the number of turns that
    its first conversation has in common with the one before it, and that all its
    conversations have in common with that one (-1 without one before).
    """

    def __init__(self, number: int, borders: dict[int, tuple[int, int]]):
        self.number, self.borders = number, borders
        self.next_shared = next((borders[s][0] for s in sorted(borders) if s > number), -1)
        self.open: list[Node] = []
        self.path: list[bytes] = []
        self.done: list[list] = []

    def top(self, depth: int, begun: bool) -> int:
        """The shard in which an open node begins."""
        if begun:
            return self.number
        return max(s for s, (_, common) in self.borders.items() if s < self.number and common < depth)

    def read(self, conv: int, path: list[bytes], words: list[int]) -> None:
        if self.open:
            common = 0
            for mine, last in zip(path, self.path):
                if mine != last:
                    break
                common += 1
            self.close(common + 1)
        else:
            common = self.borders[self.number][0]
            self.open = [Node(w, begun=False) for w in [0, *words][: common + 1]]
        self.open += [Node(w, begun=True) for w in [0, *words][len(self.open) :]]
        self.path = path
        self.open[-1].count(1, conv)
        self.open[-1].ends.append(conv)

    def close(self, depth: int, last: bool = False) -> None:
        """Finish the open nodes from ``depth`` on; at the shard's end some go on in the next."""
        while len(self.open) > depth:
            node, at = self.open.pop(), len(self.open)
            goes_on = last and at <= self.next_shared
            node.leaves += not node.inner and not goes_on
            # Each sharer but one saves the words; the shard that begins a node leaves that one out.
            node.saved += (node.convs - node.begun) * node.words
            whole = node.begun and not goes_on
            top = None if whole else self.top(at, node.begun)
            ends = ",".join(map(str, node.ends))
            for child in node.waiting:
                child[2:4] = (node.least, None) if whole else (None, top)
                self.done.append(child)
            row = [node.least, at, None, None, top, self.number, node.convs, node.children, node.leaves, node.saved]
            row += [None, hashlib.sha256(ends.encode()).hexdigest()] if whole else [ends, None]
            if not self.open:
                self.done.append(row)
                return
            parent = self.open[-1]
            parent.count(node.convs, node.least)
            parent.children += node.begun
            parent.leaves += node.leaves
            parent.saved += node.saved
            parent.inner = True
            if parent.begun:
                # The parent's smallest conversation may still come.
                parent.waiting.append(row)
            else:
                row[3] = self.top(at - 1, begun=False)
                self.done.append(row)

    def take(self) -> pa.RecordBatch:
        done, self.done = self.done, []
        return _batch(done, NODE)


def _batch(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [column.split() for column in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, fields)], [name for name, _ in fields]
    )


def _add_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of skeleton nodes, which come in the order of node and shard."""
    rows, row, digest = [], None, None
    for batch in batches:
        for part in zip(*(batch.column(name).to_pylist() for name in NAMES)):
            if row is None or (row[4], row[1]) != (part[4], part[1]):
                if row is not None:
                    rows.append([*row[:11], digest.hexdigest()])
                row, digest, first = [*part[:10], None], hashlib.sha256(), True
            else:
                row[0] = min(row[0], part[0])
                row[6:10] = (a + b for a, b in zip(row[6:10], part[6:10]))
            if part[10]:
                digest.update(("" if first else ",").encode() + part[10].encode())
                first = False
        if len(rows) >= ROWS:
            yield _batch(rows, NODE)
            rows = []
    if row is not None:
        yield _batch([*rows, [*row[:11], digest.hexdigest()]], NODE)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv``, the digests of its turns in order and their numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select(
        "conv",
        F.struct(
            "turn",
            F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)))).alias("digest"),
            F.size(words_of(F.col("text"))).alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        digests = digests.unionByName(conversations.select("conv"), allowMissingColumns=True)
    ordered = digests.groupBy("conv").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv", F.col("turns.digest").alias("path"), F.col("turns.words").alias("words"))


def _common(a: Column, b: Column) -> Column:
    """The number of first elements that two arrays have in common."""
    other = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(other == 0, F.size(a)).otherwise(other - 1)


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """What every shard that is not empty shares with the conversation before it, as ``Shard`` takes it."""
    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(
        F.min(F.struct("path", "conv"))["path"].alias("first"), F.max(F.struct("path", "conv"))["path"].alias("last")
    )
    before = F.lag("last").over(Window.orderBy("shard"))
    shared = F.when(before.isNull(), -1).otherwise(_common(F.col("first"), before))
    found = ends.select("shard", shared.alias("shared"), _common(F.col("first"), F.col("last")).alias("within"))
    return {r["shard"]: (r["shared"], min(r["shared"], r["within"])) for r in found.collect()}


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each different beginning of the conversations, the empty one included.

    ``conversations`` may add ids of conversations without turns.  Turns are
    ordered by number, nulls first, equal numbers by digest; null roles and texts
    are empty, a repeated turn counts each time, rows without a conversation id
    are left out, and without conversations there is no node.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (turns), ``parent_conv_id`` (that of the node one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes below, or itself, that nothing continues),
    ``saved_tokens`` (words that need no second reading when every shared turn of
    the node and below is read once) and ``ends_sha256`` (SHA-256 of the ids of
    the conversations that end here, in order, joined by commas).

    A conversation's digests, some 20 bytes a turn, are one value.
    """
    spark = turns.sparkSession
    named = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"),
        F.col(turn).alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
    )
    if conversations is not None:
        conversations = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv"))
    shards = materialize(
        _paths(named, conversations).repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    )
    borders = _borders(shards)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(TaskContext.get().partitionId(), borders)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "path", "words"))):
                shard.read(*row)
                if len(shard.done) >= ROWS:
                    yield shard.take()
        shard.close(0, last=True)
        yield shard.take()

    store = work_folder(spark, "tree")
    shards.mapInArrow(finish, NODE).write.parquet(store)
    found = spark.read.parquet(store)
    skeleton = (
        found.where("top is not null")
        .repartition("top", "depth")
        .sortWithinPartitions("top", "depth", "shard")
        .mapInArrow(_add_parts, NODE)
    )
    # One path of nodes for each border between shards.
    parents = skeleton.select(
        F.col("top").alias("parent_top"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent")
    )
    return (
        found.where("top is null")
        .unionByName(skeleton)
        .join(F.broadcast(parents), ["parent_top", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "ends_sha256",
        )
    )
