"""Generic table operators; they take DataFrames and column names only."""

from larder.operators.dedup import distinct_rows, latest_per_key, pick_per_key
from larder.operators.keys import continue_keys, number_rows
from larder.operators.scd2 import changed_columns, scd2_initial, scd2_merge
from larder.operators.topn import top_n_per_group
from larder.operators.update import update_by_key

__all__ = [
    "changed_columns",
    "continue_keys",
    "distinct_rows",
    "latest_per_key",
    "number_rows",
    "pick_per_key",
    "scd2_initial",
    "scd2_merge",
    "top_n_per_group",
    "update_by_key",
]
