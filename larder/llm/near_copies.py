"""Near-duplicate documents by tensored MinHash banding, confirmed on full shingle sets.

Instead of one independent group of minhashes per table, a few small
collections are computed and every pair of collections forms a table key, so 32
minhashes serve 120 tables.  Two documents share a key if they agree in two
collections, so the 120 keys need not be written out: agreements are counted.

That finds most groups with about one test a document.  What it leaves apart is then
compared in full: all pairs that agree in any collection and are in different groups.  At a
similarity of 0.75, 2 pairs in a million agree in none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.words import mix, shingle_sets
from larder.session import work_folder

COLLECTIONS = 16
PER_COLLECTION = 2
_RANDOM = np.random.default_rng(75)
_SEEDS = _RANDOM.integers(1, 1 << 63, (COLLECTIONS * PER_COLLECTION, 1), np.uint64)
# Wider keys of four collections each, every collection in eight of them.  They
# split a large family of alike documents into small cells of its closest members.
WIDE_KEYS = [key.tolist() for _ in range(8) for key in _RANDOM.permutation(COLLECTIONS).reshape(-1, 4)]
# Members of a cell that one task compares with as many others.
BLOCK = 500


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One hash for each collection of minhashes."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 16):
        least = np.minimum(least, mix(shingles[None, at : at + (1 << 16)] ^ _SEEDS).min(axis=1))
    least = least.reshape(COLLECTIONS, PER_COLLECTION)
    return mix(least[:, 0] * np.uint64(3) + mix(least[:, 1])).view(np.int64)


def _parities(shingles: np.ndarray) -> bytes:
    """Whether each bucket of hashes holds an odd number of shingles, as bits; two to four buckets a shingle.

    Two sets differ in at least as many shingles as their bits do.
    """
    buckets = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(buckets - 1)).view(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


def _sketches(documents: DataFrame) -> DataFrame:
    """``doc``, ``n_shingles``, two hashes of the whole set, the hash of each collection, and the parities."""

    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, signatures, parities = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                n.append(len(shingles))
                one.append(int(np.bitwise_xor.reduce(shingles).view(np.int64)))
                two.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(_signature(shingles) if len(shingles) else None)
                parities.append(_parities(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(n, pa.int64()),
                    pa.array(one, pa.int64()),
                    pa.array(two, pa.int64()),
                    pa.array(signatures, pa.list_(pa.int64())),
                    pa.array(parities, pa.binary()),
                ],
                ["doc", "n_shingles", "one", "two", "signature", "parities"],
            )

    return documents.mapInArrow(
        sketched, "doc long, n_shingles long, one long, two long, signature array<long>, parities binary"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holds = []
            for left, right in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                holds.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(holds, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def _possible(cell: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a cell's members in different groups, without those whose parities rule a link out."""
    order = np.argsort(cell["n_shingles"], kind="stable")
    first, n, group, block = (cell[name][order] for name in ("first", "n_shingles", "group", "block"))
    parities = [cell["parities"][at] for at in order]
    sizes = np.array([len(bits) for bits in parities])
    # No link between sets of which one is too large for the other.
    upto = np.searchsorted(n, n * 100 // percent, "right")
    within = cell["low"][0] == cell["high"][0]
    for size in np.unique(sizes).tolist():
        begin, end = np.searchsorted(sizes, size), np.searchsorted(sizes, size, "right")
        folded = np.empty((upto[end - 1] - begin, size // 8), np.uint64)
        for at in range(len(folded)):
            bits = np.frombuffer(parities[begin + at], np.uint64)
            folded[at] = np.bitwise_xor.reduce(bits.reshape(-1, size // 8), axis=0)
        for at in range(begin, end):
            others = np.arange(at + 1, upto[at])
            others = others[(group[others] != group[at]) & (within | (block[others] != block[at]))]
            if len(others):
                differ = np.bitwise_count(folded[others - begin] ^ folded[at - begin]).sum(axis=1, dtype=np.int64)
                others = others[(100 + percent) * differ <= (100 - percent) * (n[others] + n[at])]
                yield np.minimum(first[others], first[at]), np.maximum(first[others], first[at])


def _still_apart(classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different groups that agree in a collection and may be linked.

    Cells whose members are all in one group are left out.  The members of a large
    cell are dealt to blocks, and every two blocks are compared in a task of their own.
    """
    members = (
        classes.join(groups, F.col("first") == F.col("node"), "left")
        .select("first", F.coalesce("component", "first").alias("group"), F.posexplode("signature").alias("c", "h"))
    )
    mixed = (
        members.groupBy("c", "h")
        .agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("last"))
        .where("least != last")
        .select("c", "h", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    places = (
        members.join(mixed, ["c", "h"])
        .groupBy("first", "group")
        .agg(F.collect_list(F.struct("c", "h", "blocks")).alias("places"))
    )
    dealt = (
        classes.select("first", "n_shingles", "parities")
        .join(places, "first")
        .select("first", "n_shingles", "parities", "group", F.inline("places"))
        .withColumn("block", F.pmod(F.xxhash64("first", "c"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    cell = ["c", "h", "low", "high"]

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in chain(batches, [None]):
            parts = rest + ([] if batch is None else [pa.Table.from_batches([batch])])
            if not parts:
                continue
            table = pa.concat_tables(parts)
            data = {name: table[name].to_numpy() for name in table.column_names}
            changes = np.any([data[name][1:] != data[name][:-1] for name in cell], axis=0)
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(table)]
            if batch is not None:
                # The last cell may go on in the next batch.
                edges.pop()
                rest = [table.slice(edges[-1])]
            pairs = [
                pair
                for begin, end in zip(edges, edges[1:])
                if end - begin > 1
                for pair in _possible({name: column[begin:end] for name, column in data.items()}, percent)
            ]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*pairs)], ["a", "b"])

    together = dealt.select(*cell, "first", "n_shingles", "parities", "group", "block").repartition(*cell)
    return together.sortWithinPartitions(*cell).mapInArrow(compared, "a long, b long").distinct()


def near_copies(documents: DataFrame, doc: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``doc``, ``n_shingles``, ``component`` and ``kept`` for every row of ``documents``.

    Documents are linked if the Jaccard similarity of their five-word shingle
    sets is at least ``percent`` hundredths; ``component`` is the smallest
    reachable id, and ``kept`` tells whether it is the row's own.  Texts without
    words are linked with nothing.  Rows that share an id are one document.
    Rows without an id are compared with nothing and kept.

    Documents with equal sets go on as one and get its component at the end.  The documents
    that share a collection, or a wider key, are offered to each other through three of them; a
    document is first tested against the one it shares most with, and after that
    only across the groups that have formed, so a large group of copies costs
    about one test a document.  At last, all pairs that share a collection and are
    still in different groups are compared.
    """
    spark, folder = documents.sparkSession, work_folder(documents.sparkSession, "copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    sketches = stored(_sketches(rows), "sketches")
    usable = sketches.where(F.col("doc").isNotNull() & (F.col("n_shingles") > 0))
    same_set = ["n_shingles", "one", "two"]
    classes = stored(
        usable.groupBy(*same_set).agg(
            F.min("doc").alias("first"), F.first("signature").alias("signature"), F.first("parities").alias("parities")
        ),
        "classes",
    )
    # Rows that share an id tie their sets together.  All other copies stay out of the
    # graph, where a text with many copies would be one node with as many links.
    own_set = F.struct(*same_set)
    several = usable.groupBy("doc").agg(F.min(own_set).alias("least"), F.max(own_set).alias("last")).where("least != last")
    ties = usable.join(several, "doc", "left_semi").join(classes, same_set).select("doc", "first")

    # Who shares a collection with whom: every cell offers its members up to
    # three of them.  All cells rank documents alike, so that the same few are
    # offered again and again.
    wide = F.array(*[F.xxhash64(*[F.col("signature")[at] for at in key]) for key in WIDE_KEYS])
    cells = classes.select("first", F.posexplode(F.concat("signature", wide)).alias("c", "h"))
    rank = F.xxhash64("first")
    hubs = stored(
        cells.groupBy("c", "h")
        .agg(
            F.min("first").alias("least"),
            F.max("first").alias("last"),
            F.min_by("first", rank).alias("low"),
            F.max_by("first", rank).alias("high"),
        )
        .where("least != last")
        .select("c", "h", F.array_distinct(F.array("least", "low", "high")).alias("hubs")),
        "hubs",
    )
    # Two shared collections are one shared table key; a wide key holds more than that.
    offers = stored(
        cells.join(hubs, ["c", "h"])
        .select(
            F.col("first").alias("doc"),
            F.explode("hubs").alias("hub"),
            F.when(F.col("c") < COLLECTIONS, 1).otherwise(2).alias("shared"),
        )
        .where("doc != hub")
        .groupBy("doc", "hub")
        .agg(F.sum("shared").alias("times"))
        .where("times > 1"),
        "offers",
    )
    suspects = offers.select("doc").union(offers.select("hub")).distinct()

    def texts_of(docs: DataFrame, name: str) -> DataFrame:
        # Planned alike at every size: the ids grow with the input and are never broadcast here.
        return stored(rows.join(docs.hint("merge"), "doc", "left_semi").dropDuplicates(["doc"]), name)

    texts = texts_of(suspects, "texts")

    favourite = offers.groupBy("doc").agg(F.max_by("hub", F.struct("times", -F.col("hub"))).alias("hub"))
    first_pairs = stored(favourite.select(F.col("hub").alias("a"), F.col("doc").alias("b")), "first")
    first_links = stored(_confirmed(first_pairs, texts, percent), "first-links")
    # Two steps up from a document along confirmed links: the same end means the same group.
    up = first_links.select(F.col("b").alias("node"), F.col("a").alias("up"))
    further = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
    tops = up.join(further, "up", "left").select("node", F.coalesce("top", "up").alias("top"))

    def grouped(frame: DataFrame, node: str, name: str) -> DataFrame:
        labels = tops.select(F.col("node").alias(node), F.col("top").alias("label"))
        return frame.join(labels, node, "left").withColumn(name, F.coalesce("label", node)).drop("label")

    across = (
        grouped(grouped(offers, "doc", "doc_group"), "hub", "hub_group")
        .where("doc_group != hub_group")
        .select(F.greatest("doc", "hub").alias("b"), F.least("doc", "hub").alias("a"))
        .distinct()
    )
    tested = first_pairs.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a"))
    more = stored(across.join(tested, ["a", "b"], "left_anti").select("a", "b"), "more")
    more_links = _confirmed(more, texts, percent)

    links = first_links.unionByName(more_links).unionByName(ties.toDF("a", "b"))
    groups = stored(connected_components(links), "groups")

    apart = stored(_still_apart(classes, groups, percent), "apart")
    last_texts = texts_of(apart.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "last-texts")
    last_links = _confirmed(apart, last_texts, percent)
    components = connected_components(groups.toDF("a", "b").unionByName(last_links))
    of_set = classes.join(components, F.col("first") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component")
    )
    grouped_docs = usable.join(of_set, same_set).where("doc != component").select("doc", "component").distinct()
    return (
        sketches.select("doc", "n_shingles")
        .join(grouped_docs, "doc", "left")
        .select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))
        .withColumn("kept", F.coalesce(F.col("doc") == F.col("component"), F.lit(True)))
    )


def drop_near_copies(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each group of near copies, the one with the smallest id."""
    dropped = near_copies(documents, doc, text).where(~F.col("kept")).select(F.col("doc").alias(doc)).distinct()
    return documents.join(dropped, doc, "left_anti").select(*documents.columns)
