"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors and queries are dealt into blocks.  Within a pair of blocks every
dimension has its vectors in sorted order; the search reads all these lists
from both ends in step, scores each vector when it first turns up, and stops
for a query once no unread vector can reach its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; missing last components are 0."""
    column = table.column("vector").combine_chunks()
    sizes = np.asarray(column.value_lengths())
    flat = np.asarray(column.flatten())
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def threshold_search(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and score of each query's k best vectors.

    ``own`` and ``rows`` identify rows: a query's own row is no answer.  Equal
    scores go to the smaller of ``ids``.
    """
    n = len(vectors)
    order, dimensions = np.argsort(vectors, axis=0, kind="stable"), np.arange(vectors.shape[1])
    seen = np.zeros(n, bool)
    best_q, best_v, best_s = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kth = np.full(len(queries), -np.inf)
    active = np.arange(len(queries))
    read, step = 0, max(1, n // 256)
    while read < n and len(active):
        upto = min(n, read + step)
        turned_up = np.unique(np.concatenate([order[read:upto].ravel(), order[n - upto : n - read].ravel()]))
        new = turned_up[~seen[turned_up]]
        seen[new] = True
        scores = queries[active] @ vectors[new].T
        scores[own[active][:, None] == rows[new][None, :]] = -np.inf
        if len(new) > k:
            floor = np.maximum(kth[active], -np.partition(-scores, k - 1, axis=1)[:, k - 1])
        else:
            floor = kth[active]
        at_q, at_v = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        best_q = np.concatenate([best_q, active[at_q]])
        best_v = np.concatenate([best_v, new[at_v]])
        best_s = np.concatenate([best_s, scores[at_q, at_v]])
        ranked = np.lexsort((ids[best_v], -best_s, best_q))
        best_q, best_v, best_s = best_q[ranked], best_v[ranked], best_s[ranked]
        place = np.arange(len(best_q)) - np.searchsorted(best_q, best_q)
        last = place == k - 1
        kth[best_q[last]] = best_s[last]
        keep = place < k
        best_q, best_v, best_s = best_q[keep], best_v[keep], best_s[keep]
        # Unread components lie between the two ends of each list.
        low, high = vectors[order[upto - 1], dimensions], vectors[order[n - upto], dimensions]
        bound = np.maximum(queries[active] * low, queries[active] * high).sum(axis=1)
        active = active[(bound >= kth[active]) & ~seen.all()]
        read, step = upto, step * 2
    return best_q, best_v, best_s


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; all other
    rows are candidates, repeated ids and vectors included.  Components count as
    ``floor(256 * x)``; missing last components count as 0.  Scores are exact
    while they stay below 2^53.  Null vectors and those with null or non-finite
    components take no part, rows without an id neither.  A query gets fewer
    rows only if there are fewer candidates.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(vector_id).cast("long").alias("id"),
        quantised(F.col(vector)).alias("vector"),
        is_query.alias("is_query"),
    ).where(F.col("vector").isNotNull() & F.col("id").isNotNull())
    size = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1)), F.max(F.size("vector"))).first()
    blocks, query_blocks, width = -(-size[0] // block_rows) or 1, -(-size[1] // block_rows) or 1, size[2] or 0

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = rows.select("row", "id", "vector", dealt(blocks).alias("b")).select("*", every(query_blocks).alias("q"))
    asked = rows.where("is_query").select("row", "id", "vector", dealt(query_blocks).alias("q"))
    asked = asked.select("*", every(blocks).alias("b"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        own, ids, row = (np.asarray(t) for t in (queries["row"], block["id"], block["row"]))
        if not len(own) or not len(row):
            found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        else:
            found = threshold_search(_matrix(queries, width), own, _matrix(block, width), row, ids, k)
        q, v, score = found
        return pa.table(
            {
                "query_row": own[q],
                "query_id": np.asarray(queries["id"])[q],
                "vec_id": ids[v],
                "score": score.astype(np.int64),
            }
        )

    found = (
        asked.groupBy("q", "b")
        .cogroup(data.groupBy("q", "b"))
        .applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
