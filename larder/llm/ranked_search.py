"""Ranked word search of many queries at once, sharing the work on common terms.

A document's score for a query is a sum over the query's terms, so queries with
terms in common add up the same numbers.  The queries are mined for shared sets
of terms, first those that always occur together, then the pairs that most
queries share, over and over.  That gives a graph of partial sums in which every
shared set is added up once per document; each query adds the few that it needs.

One pass counts the query terms of every document; the second scores those
counts in batches and keeps each query's best documents of a task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import work_folder

# ASCII characters other than letters and digits separate terms; A-Z count as a-z.
_FOLDED = bytes(
    byte if byte >= 128 or chr(byte).isdigit() or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32
    for byte in range(256)
)
# Queries mined together have so many pairs of terms at most (a single query may have more).
PAIRS = 4_000_000
# Bytes of partial sums held at once.
SUMS = 1 << 26


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return text.translate(_FOLDED).split() if text else []


@dataclass
class SharedSums:
    """Partial sums of some queries: ``sums[i]`` adds up earlier nodes and is node ``len(terms) + i``.

    The first nodes are the ``terms`` themselves; ``queries`` lists each query's
    number and the nodes that make up its score.
    """

    terms: list[int]
    sums: list[list[int]]
    queries: list[tuple[int, list[int]]]


def share_sums(queries: list[tuple[int, set[int]]]) -> SharedSums:
    """Mine the shared term sets of queries, each a number and a set of terms."""
    users: dict[int, set[int]] = defaultdict(set)
    for number, (_, terms) in enumerate(queries):
        for term in terms:
            users[term].add(number)
    terms = sorted(users)
    sums: list[list[int]] = []
    parts: list[set[int]] = [set() for _ in queries]

    together: dict[frozenset[int], list[int]] = defaultdict(list)
    for node, term in enumerate(terms):
        together[frozenset(users[term])].append(node)
    for numbers, nodes in together.items():
        if len(nodes) > 1:
            sums.append(nodes)
            nodes = [len(terms) + len(sums) - 1]
        for number in numbers:
            parts[number].update(nodes)

    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for number, nodes in enumerate(parts):
        for pair in combinations(sorted(nodes), 2):
            holders[pair].add(number)
    queue = [(-len(numbers), pair) for pair, numbers in holders.items() if len(numbers) > 1]
    heapq.heapify(queue)
    while queue:
        size, pair = heapq.heappop(queue)
        numbers = {n for n in holders[pair] if parts[n].issuperset(pair)}
        if len(numbers) < -size:
            # Some of its queries have used one of the two since; look again later.
            if len(numbers) > 1:
                heapq.heappush(queue, (-len(numbers), pair))
            continue
        sums.append(list(pair))
        made, beside = len(terms) + len(sums) - 1, defaultdict(set)
        for number in numbers:
            parts[number].difference_update(pair)
            for node in parts[number]:
                beside[node, made].add(number)
            parts[number].add(made)
        for new, who in beside.items():
            if len(who) > 1:
                holders[new] = who
                heapq.heappush(queue, (-len(who), new))
    return SharedSums(terms, sums, [(q, sorted(nodes)) for (q, _), nodes in zip(queries, parts)])


def _blocks(queries: Iterable[tuple[int, set[int]]]) -> Iterator[list[tuple[int, set[int]]]]:
    """Consecutive queries, as many as may be mined together."""
    block, pairs = [], 0
    for query in queries:
        cost = len(query[1]) ** 2
        if block and pairs + cost > PAIRS:
            yield block
            block, pairs = [], 0
        block.append(query)
        pairs += cost
    if block:
        yield block


def _counted(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc``, ``n`` (terms with repeats), and the query terms among them with their numbers of occurrences."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, found, times = [], [], []
            for text in batch.column("body").cast(pa.large_string()).cast(pa.large_binary()).to_pylist():
                terms = terms_of(text)
                counts = Counter(terms)
                known = counts.keys() & vocabulary.keys()
                length.append(len(terms))
                found.append([vocabulary[t] for t in known])
                times.append([counts[t] for t in known])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(length, pa.int64()),
                    pa.array(found, pa.list_(pa.int32())),
                    pa.array(times, pa.list_(pa.int64())),
                ],
                ["doc", "n", "terms", "times"],
            )

    return documents.mapInArrow(count, "doc long, n long, terms array<int>, times array<long>")


class Best:
    """The ``k`` highest scores so far, ties to the smaller document."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.k else 1
        good = np.flatnonzero(scores >= least)
        if len(good):
            scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
            order = np.lexsort((docs, -scores))[: self.k]
            self.scores, self.docs = scores[order], docs[order]


def _best_documents(counted: DataFrame, shared: SharedSums, weights: list[int], total: int, length: int, k: int):
    """Each query's ``k`` best documents of every task."""
    nodes = len(shared.terms) + len(shared.sums)
    node_of = np.full(len(weights), -1)
    node_of[shared.terms] = np.arange(len(shared.terms))
    weight = np.array(weights, np.int64)
    at_once = max(1, SUMS // (8 * nodes))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in shared.queries]
        for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
            docs = batch.column("doc").to_numpy()
            terms, times = batch.column("terms").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            owner = np.repeat(np.arange(len(docs)), batch.column("terms").value_lengths().to_numpy())
            mine = node_of[terms] >= 0
            terms, times, owner = terms[mine], times[mine], owner[mine]
            # Longer documents need more occurrences; the product may exceed 64 bits.
            norm = np.array([10 + 90 * n * total // length for n in batch.column("n").to_pylist()], np.int64)
            partial = np.zeros((nodes, len(docs)), np.int64)
            partial[node_of[terms], owner] = weight[terms] * (10**9 * times // (1000 * times + 8 * norm[owner]))
            for i, parts in enumerate(shared.sums, len(shared.terms)):
                np.sum(partial[parts], axis=0, out=partial[i])
            for (_, parts), found in zip(shared.queries, best):
                found.add(partial[parts].sum(axis=0), docs)
        yield pa.RecordBatch.from_pydict(
            {
                "query": np.repeat([q for q, _ in shared.queries], [len(b.docs) for b in best]).astype(np.int64),
                "doc_id": np.concatenate([b.docs for b in best]),
                "score": np.concatenate([b.scores for b in best]),
            }
        )

    return counted.mapInArrow(score, "query long, doc_id long, score long")


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    query_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters.  Each different
    query term adds its rarity times a share of occurrences that levels off, the
    later the longer the document is against the average.  All documents with a
    score above 0 compete; equal scores go to the smaller id.  A query without a
    known term gives no rows, a query row that repeats is answered once for each
    row.  Documents without an id count in the statistics but are not ranked.

    Queries, their terms and their weights are held by the driver and every task,
    as a set of questions to any number of documents.  The documents' counts of
    query terms are kept in the session's work folder.
    """
    spark = documents.sparkSession
    asked, ids, vocabulary = [], [], {}
    for row in queries.select(F.col(query_id).alias("id"), F.col(text).cast("binary").alias("body")).toLocalIterator():
        terms = set(terms_of(bytes(row["body"]) if row["body"] is not None else None))
        asked.append((len(ids), {vocabulary.setdefault(t, len(vocabulary)) for t in terms}))
        ids.append((len(ids), row["id"]))

    store = work_folder(spark, "terms")
    _counted(documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body")), vocabulary).write.parquet(store)
    counted = spark.read.parquet(store)
    total, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]

    answers = spark.createDataFrame([], "query long, doc_id long, score long")
    for block in _blocks((q, {t for t in terms if t in holding}) for q, terms in asked):
        shared = share_sums([(q, terms) for q, terms in block if terms])
        if shared.queries:
            known = counted.where("doc is not null and size(terms) > 0")
            answers = answers.unionByName(_best_documents(known, shared, weights, total, length, k))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    named = spark.createDataFrame(ids, f"query long, {query_id} {queries.schema[query_id].dataType.simpleString()}")
    return (
        answers.withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= k)
        .join(F.broadcast(named), "query")
        .select(query_id, "rank", "doc_id", "score")
    )
