"""Packing of whole documents into as few token sequences as possible.

Lengths are whole numbers up to the sequence length, so however many documents
there are, the problem is a table of counts with one row per length.  The table
is first reduced: a small set of lengths that can replace every other set
holding its longest member is fixed for good (Martello and Toth's dominance).
What is left goes, longest first, where it leaves the least room.  The outcome
says how many sequences of each make-up there are; documents of one length are
interchangeable, so each finds its place from its rank among them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.packing import ByteLevelTokenizer
from larder.session import work_folder

# So many sequences, each holding so many pieces of each length.
Fill = tuple[int, tuple[tuple[int, int], ...]]


def _few(left: dict[int, int], lengths: Iterable[int], number: int) -> list[int]:
    """The first ``number`` pieces, in the order of ``lengths``, each length as often as it is left."""
    found: list[int] = []
    for length in lengths:
        found += [length] * min(left[length], number - len(found))
        if len(found) == number:
            break
    return found


def _dominating(left: dict[int, int], longest: int, room: int) -> list[int] | None:
    """Companions of a piece, leaving it ``room``, that are as good as any others; None if not proven.

    Companions dominate others if each of the others can take the place of one of
    them, alone or together, so that exchanging the two never needs more sequences.
    """
    others = {n: c - (n == longest) for n, c in left.items()}
    fitting = sorted(n for n, c in others.items() if c and n <= room)
    if not fitting:
        return []
    best = fitting[-1]
    smallest = _few(others, fitting, 3)
    if best == room or sum(smallest[:2]) > room or len(smallest) == 1:
        return [best]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # Two others fit at most: take the longest and the longest that fits beside it,
    # unless two pieces that are both longer than the second fit as well.
    others[best] -= 1
    second = max((n for n in fitting if others[n] and n <= room - best), default=0)
    others[best] += 1
    rivals = _few(others, (n for n in fitting if n > second), 2)
    if len(rivals) == 2 and sum(rivals) <= room:
        return None
    return [best, second] if second else [best]


def reduce_by_dominance(left: dict[int, int], capacity: int) -> Iterator[Fill]:
    """Sequences that some best packing contains, taken out of the counts ``left``."""
    found = True
    while found:
        found = False
        for longest in sorted(left, reverse=True):
            while left.get(longest):
                companions = _dominating(left, longest, capacity - longest)
                if companions is None:
                    break
                members = [longest, *companions]
                content = tuple((n, members.count(n)) for n in dict.fromkeys(members))
                times = min(left[n] // per for n, per in content)
                for n, per in content:
                    left[n] -= times * per
                    if not left[n]:
                        del left[n]
                found = True
                yield times, content


def fill_best_fit(left: dict[int, int], capacity: int) -> list[Fill]:
    """Sequences for all counted pieces: longest first, each where it leaves the least room."""
    by_room: dict[int, list[Fill]] = defaultdict(list)
    rooms: list[int] = []

    def keep(room: int, fill: Fill) -> None:
        if not by_room[room]:
            rooms.insert(bisect_left(rooms, room), room)
        by_room[room].append(fill)

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, open_now, content = capacity, -(-count // (capacity // length)), ()
            else:
                room = rooms[at]
                open_now, content = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            per = room // length
            full, rest = min(open_now, count // per), 0
            if full:
                keep(room - per * length, (full, (*content, (length, per))))
            if full < open_now and count > full * per:
                rest = count - full * per
                keep(room - rest * length, (1, (*content, (length, rest))))
            untouched = open_now - full - (rest > 0)
            if untouched:
                keep(room, (untouched, content))
            count -= full * per + rest
    return [fill for fills in by_room.values() for fill in fills]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Fill]:
    """Sequences of at most ``capacity`` for ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    fixed = list(reduce_by_dominance(left, capacity))
    return fixed + fill_best_fit(left, capacity)


class Places:
    """Sequence and offset of the piece with a given rank among those of its length."""

    def __init__(self, plan: list[Fill]):
        ranks: dict[int, int] = defaultdict(int)
        slots, sequence = [], 0
        for times, content in plan:
            offset = 0
            for length, per in content:
                slots.append((length, ranks[length], sequence, offset, per))
                ranks[length] += times * per
                offset += length * per
            sequence += times
        table = np.array(sorted(slots), np.int64).reshape(-1, 5)
        self.length, self.rank, self.sequence, self.offset, self.per = table.T
        self.key = self._key(self.length, self.rank)

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.key, self._key(length, rank), "right") - 1
        row, column = np.divmod(rank - self.rank[slot], self.per[slot])
        return self.sequence[slot] + row, self.offset[slot] + column * length


def _pieces(rows: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Encoded pieces with ``part``, the task that made them, and their ``rank`` there among those of their length."""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelTokenizer(tokenizer)
        part, seen = TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            owner, piece, start, size, rank, data = [], [], [], [], [], []
            for i, text in enumerate(batch.column("body").to_pylist()):
                ids = encoder.ids(text or "", end_id)
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                for number, (first, last) in enumerate(zip(cuts, cuts[1:])):
                    n = last - first
                    owner.append(i)
                    piece.append(number)
                    start.append(first)
                    size.append(n)
                    rank.append(seen[n])
                    data.append(ids[first:last].tobytes())
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(owner, pa.int32())),
                    pa.array(np.full(len(owner), part, np.int32)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(rank, pa.int64()),
                    pa.array(data, pa.binary()),
                ],
                ["row", "part", "piece", "start", "length", "rank", "ids"],
            )

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        encoded, f"row {kind}, part int, piece int, start long, length long, rank long, ids binary"
    )


def pack_best_fit(
    documents: DataFrame, tokenizer: str, text: str = "text", length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Documents and their places in sequences of at most ``length`` tokens, with little room left over.

    Every document is its text's ids and ``end_id``; a null text counts as
    empty.  Only a document longer than a sequence is cut: into full sequences,
    after a first piece with what is over.  Returns ``row`` (the input row without
    its text), ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset``; sequences have no gaps.  Repeated rows are packed one by one; no
    rows give no pieces.

    Only the number of pieces of each length reaches the driver, at most
    ``length`` rows.  The encoded pieces are kept in the session's work folder.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("row"), F.col(text).alias("body")
    )
    store = work_folder(spark, "pieces")
    _pieces(rows, tokenizer, length, end_id).write.option("compression", "zstd").parquet(store)
    pieces = spark.read.parquet(store)

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("number"))
    totals = counts.groupBy("length").agg(F.sum("number").alias("number")).collect()
    places = Places(plan_sequences({r["length"]: r["number"] for r in totals}, length))
    # Pieces of the same length made by earlier tasks; a length has one row per task.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("number").over(earlier), F.lit(0)).alias("before"))

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy()
            sequence, offset = places.of(size, batch.column("rank").to_numpy())
            ids = []
            for raw, n in zip(batch.column("ids"), size.tolist()):
                data = raw.as_buffer()
                ids.append(np.frombuffer(data, np.uint16 if len(data) == 2 * n else np.uint32).astype("<u4").tobytes())
            columns = [batch.column(c) for c in ("row", "piece", "start", "length")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(ids, pa.binary()), pa.array(sequence), pa.array(offset)],
                ["row", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    kind = pieces.schema["row"].dataType.simpleString()
    return (
        pieces.join(before.hint("shuffle_hash"), ["part", "length"])
        .select("row", "piece", "start", "length", (F.col("before") + F.col("rank")).alias("rank"), "ids")
        .mapInArrow(
            placed, f"row {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
        )
    )
