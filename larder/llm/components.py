"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import work_folder


def _stored(edges: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/step-{step}"
    edges.distinct().write.parquet(path)
    return edges.sparkSession.read.parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (or not larger) neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(least, "u")
    if large:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own).where("u != v")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node that has a link.

    ``links`` has two columns of ids; nulls and links to oneself are ignored.
    Each step is stored in the session's work folder.  Steps grow with the
    logarithm of the longest chain; nothing but a count reaches the driver.
    """
    a, b = links.columns
    folder = work_folder(links.sparkSession, "components")
    edges = _stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")), folder, 0
    )
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state, step = now, step + 1
        edges = _stored(_star(_star(edges, large=True), large=False), folder, step)
