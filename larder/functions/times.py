"""Lenient parsing of the text-typed times and durations of the order extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted layout of order times: date, a space, time, and optionally a fraction
# of one to six digits.  Anything else (empty text, words, other layouts) is null.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"



def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c

NUMBER_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_timestamp(c: ColumnOrName) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as timestamp_ntz.

    Impossible dates or times (``2024-02-30 25:61:00``) and any other text give
    null instead of failing the job.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_whole_number(c: ColumnOrName) -> Column:
    """Numeric text truncated toward zero as int ('45.0' gives 45); null if not numeric."""
    text = _col(c).cast("string")
    # A cast alone would also read a type suffix, as in '45d'.
    return F.when(text.rlike(NUMBER_TEXT_PATTERN), text.try_cast("double").try_cast("int"))


def _whole_seconds(ts: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.floor(micros / F.lit(1_000_000))


def whole_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from ``start`` to ``end``.

    Fractions of seconds are dropped from both times first, then the difference
    in seconds is divided by 60 truncating toward zero (119 s gives 1, -119 s
    gives -1).  Works on timestamp_ntz without any time-zone conversion.
    """
    seconds = _whole_seconds(_col(end)) - _whole_seconds(_col(start))
    return (seconds / F.lit(60)).cast("int")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: ColumnOrName) -> Column:
    """Monday that starts the week of a date or timestamp, as a date."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def yyyymmdd(c: ColumnOrName) -> Column:
    """Calendar key ``yyyyMMdd`` of a date or timestamp, as bigint."""
    d = F.to_date(_col(c))
    return F.year(d).cast("long") * 10000 + F.month(d) * 100 + F.dayofmonth(d)
