"""Column expressions built from Spark's built-in functions only."""

from larder.functions.text import contains_any, mask_tax_id, normalize_code, title_words
from larder.functions.times import (
    month_start,
    parse_timestamp,
    parse_whole_number,
    week_start,
    whole_minutes_between,
    yyyymmdd,
)

__all__ = [
    "contains_any",
    "mask_tax_id",
    "month_start",
    "normalize_code",
    "parse_timestamp",
    "parse_whole_number",
    "title_words",
    "week_start",
    "whole_minutes_between",
    "yyyymmdd",
]
