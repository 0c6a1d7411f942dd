"""Operators on whole sets of columns: trimming text and cleaning headers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tidyframe.functions.text import column, trim_spaces


class HeaderCollisionError(ValueError):
    """Two or more raw headers clean to the same column name."""


def normalized_name(header: str) -> str:
    """Strip surrounding whitespace, lower-case, and turn each space into ``_``."""
    return header.strip().lower().replace(" ", "_")


def header_collisions(headers: list[str]) -> dict[str, list[str]]:
    """Cleaned names shared by two or more headers, with those headers sorted by code point."""
    groups: dict[str, list[str]] = defaultdict(list)
    for header in headers:
        groups[normalized_name(header)].append(header)
    return {name: sorted(raw) for name, raw in groups.items() if len(raw) > 1}


def trim_strings(df: DataFrame, already_trimmed: tuple[str, ...] = ()) -> DataFrame:
    """Trim U+0020 padding from every string column; other columns, names and order stay.

    Columns listed in ``already_trimmed`` are passed through (trimming is idempotent,
    so this only saves work).
    """
    return df.select(
        [
            trim_spaces(column(field.name)).alias(field.name)
            if isinstance(field.dataType, StringType) and field.name not in already_trimmed
            else column(field.name)
            for field in df.schema.fields
        ]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name; values are untouched.

    Raises :class:`HeaderCollisionError` when two headers would clean to the same
    name, since such a table could not be written or referenced unambiguously.
    """
    collisions = header_collisions(df.columns)
    if collisions:
        detail = "; ".join(f"{name}: {raw}" for name, raw in sorted(collisions.items()))
        raise HeaderCollisionError(f"headers clean to the same column name: {detail}")
    return df.toDF(*[normalized_name(name) for name in df.columns])
