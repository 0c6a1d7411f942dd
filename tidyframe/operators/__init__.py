"""DataFrame-to-DataFrame operators, each usable with ``df.transform``.

They take column names as arguments, never start or stop a session and never
collect table data to the driver.
"""

from tidyframe.operators.columns import (
    HeaderCollisionError,
    header_collisions,
    normalize_column_names,
    normalized_name,
    trim_strings,
)
from tidyframe.operators.joins import coalescing_merge, left_join_on_key
from tidyframe.operators.rows import dedupe_rows, drop_null_keys
from tidyframe.operators.casting import parse_dates, parse_doubles, parse_ints

__all__ = [
    "HeaderCollisionError",
    "coalescing_merge",
    "dedupe_rows",
    "drop_null_keys",
    "header_collisions",
    "left_join_on_key",
    "normalize_column_names",
    "normalized_name",
    "parse_dates",
    "parse_doubles",
    "parse_ints",
    "trim_strings",
]
