"""Column expressions: built-in Spark functions composed into the cleaning rules.

Every function here takes and returns a :class:`pyspark.sql.Column`, so the rules
run inside whole-stage code generation on the executors, never in Python.
"""

from tidyframe.functions.parsing import parse_date, parse_double, parse_int
from tidyframe.functions.text import (
    column,
    display_name,
    key_text,
    strict_display_name,
    title_case,
    trim_spaces,
)

__all__ = [
    "column",
    "display_name",
    "key_text",
    "parse_date",
    "parse_double",
    "parse_int",
    "strict_display_name",
    "title_case",
    "trim_spaces",
]
