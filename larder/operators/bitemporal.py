"""History with two times: what held on a day, and what was believed about it on another.

Changes may arrive in any order.  A late one splits or replaces versions that
were already closed, and the history believed before stays readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.dedup import RECENCY
from larder.operators.scd2 import OPEN_END


def history_as_known(changes: DataFrame, key: str, tracked: Sequence[str], day: str, arrived: str) -> DataFrame:
    """Versions of every ``key`` with the days they hold and the days on which that was known.

    A row of ``changes`` says what the ``tracked`` columns were from ``day`` on and is
    known from ``arrived`` on.  Of several rows for one day the most recent known
    one counts; a day that changes nothing opens no version.  Returns ``key``,
    ``tracked``, ``valid_from``, ``valid_to``, ``known_from`` and ``known_to`` (all
    ends exclusive), one row for each unbroken time in which a version was
    believed.  Only rows of one key are ever compared, and only on the days on
    which something about it arrived.
    """
    end = F.lit(OPEN_END)
    rows = changes.select(
        key, F.col(day).alias("valid_from"), F.col(arrived).alias("_arrived"), F.struct(*RECENCY, *tracked).alias("_row")
    )
    # One row per key, day and arrival is enough: the most recent.
    rows = rows.groupBy(key, "valid_from", "_arrived").agg(F.max("_row").alias("_row"))
    news = rows.select(key, F.col("_arrived").alias("known_from")).distinct()
    in_time = Window.partitionBy(key).orderBy("known_from")
    news = news.select(
        "*", F.row_number().over(in_time).alias("_turn"), F.coalesce(F.lead("known_from").over(in_time), end).alias("known_to")
    )
    known = (
        news.join(rows, key)
        .where("_arrived <= known_from")
        .groupBy(key, "known_from", "known_to", "_turn", "valid_from")
        .agg(F.max("_row").alias("_row"))
        .select(key, "known_from", "known_to", "_turn", "valid_from", *[F.col("_row")[c].alias(c) for c in tracked])
    )
    by_day = Window.partitionBy(key, "_turn").orderBy("valid_from")
    values = F.struct(*tracked)
    opens = F.lag("valid_from").over(by_day).isNull() | ~values.eqNullSafe(F.lag(values).over(by_day))
    versions = known.withColumn("_opens", opens).where("_opens").withColumn(
        "valid_to", F.coalesce(F.lead("valid_from").over(by_day), end)
    )
    version = [key, *tracked, "valid_from", "valid_to"]
    # Equal versions in turns without a gap have the same difference to their rank.
    rank = F.row_number().over(Window.partitionBy(*version).orderBy("_turn"))
    return (
        versions.withColumn("_stretch", F.col("_turn") - rank)
        .groupBy(*version, "_stretch")
        .agg(F.min("known_from").alias("known_from"), F.max("known_to").alias("known_to"))
        .drop("_stretch")
    )
