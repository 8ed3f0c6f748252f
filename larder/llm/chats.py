"""Logged conversations: drop the snapshots that a longer log continues, render the rest.

Chat systems often log the whole conversation after every turn, so one exchange
is stored many times, each log a prefix of the next.  Every turn gets a hash of
all turns up to it; a conversation whose last hash is an inner hash of another
one is such a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = ["position", "hash", "check"]


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each turn's position in its conversation, the number of turns, and the hash of all up to it."""
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    numbered = turns.withColumn("position", F.row_number().over(in_order)).withColumn(
        "turns", F.count("*").over(Window.partitionBy("conv"))
    )
    # Turn hashes include the position, so their exclusive or stands for the sequence.
    parts = [F.col("position"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    upto = Window.partitionBy("conv").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select(
        "*",
        F.bit_xor(F.xxhash64(*parts)).over(upto).alias("hash"),
        F.bit_xor(F.xxhash64(F.lit("check"), *parts)).over(upto).alias("check"),
    )


def render(turns: Column) -> Column:
    """One text of an ordered array of (role, text): ``<|role|>``, line feed, text, ``<|end|>``, line feed.

    A marker's start within a turn's own words is written ``< |``.
    """

    def plain(value: Column) -> Column:
        return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))

    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit("<|"), plain(t["role"]), F.lit("|>\n"), plain(t["text"]), F.lit("<|end|>\n"))),
        "",
    )


def format_conversations(
    conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The longest logs as training text: ``conv_id``, ``n_turns``, ``n_copies`` and ``rendered``.

    A conversation is dropped if a longer one starts with exactly its turns.  Of
    equal ones the smallest id stays, and ``n_copies`` counts them.  Turns are
    ordered by number, then role and text, nulls first; a turn logged twice
    counts once.  Null roles and texts are empty; rows without a conversation id
    belong to one conversation.  A rendered conversation is one value, so each
    must fit a row; other columns are ignored.
    """
    turns = _with_prefix_hashes(
        conversations.select(
            F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
        ).distinct()
    )
    inner = turns.where("position < turns").select(*PREFIX).distinct()
    chosen = (
        turns.where("position = turns")
        .groupBy(*PREFIX)
        .agg(F.min("conv").alias("chosen"), F.count("*").alias("n_copies"))
        .join(inner, PREFIX, "left_anti")
        .select("chosen", "n_copies")
    )
    return (
        turns.select("conv", "position", "role", "text")
        .join(chosen, F.col("conv").eqNullSafe(F.col("chosen")))
        .groupBy("conv")
        .agg(
            F.count("*").alias("n_turns"),
            F.first("n_copies").alias("n_copies"),
            F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns"),
        )
        .select(F.col("conv").alias("conv_id"), "n_turns", "n_copies", render(F.col("turns")).alias("rendered"))
    )
