"""Cleaning recipes for the owners and licenses extracts.

Owners: text key, title-cased name parts, a display name, trimmed text, clean
headers, whole-row deduplication. No key filter: owners without an account stay.

Licenses: trimmed text, clean headers, typed dates / ints / doubles, rows without
an account number or a usable license id dropped, whole-row deduplication.

Deduplication runs last, so rows that differed only in padding, name case or
number spelling collapse into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyframe.functions.text import column, display_name, key_text, strict_display_name, title_case
from tidyframe.operators.columns import normalize_column_names, normalized_name, trim_strings
from tidyframe.operators.rows import dedupe_rows, drop_null_keys
from tidyframe.operators.casting import parse_dates, parse_doubles, parse_ints
from tidyframe.plans.specs import LICENSES, OWNERS, TableSpec


def raw_column(df: DataFrame, clean_name: str) -> str:
    """The raw header of ``df`` whose cleaned form is ``clean_name``."""
    for name in df.columns:
        if normalized_name(name) == clean_name:
            return name
    raise ValueError(f"no column cleans to {clean_name!r}; columns are {df.columns}")


def key_to_string(df: DataFrame, spec: TableSpec = OWNERS) -> DataFrame:
    """Make the join key text without U+0020 padding; other columns stay."""
    key = raw_column(df, spec.key)
    return df.withColumn(key, key_text(column(key)))


def title_case_names(df: DataFrame, spec: TableSpec = OWNERS) -> DataFrame:
    """Title-case and trim the name parts."""
    parts = [raw_column(df, name) for name in spec.name_parts]
    return df.withColumns({name: title_case(column(name)) for name in parts})


def with_display_name(df: DataFrame, spec: TableSpec = OWNERS, strict: bool = False) -> DataFrame:
    """Append the display name built from the name parts as they stand.

    ``strict=False`` gives ``Last, First M`` skipping NULL parts (never NULL);
    ``strict=True`` gives ``Last,First M``, NULL when any part is NULL.
    """
    last, first, middle = (column(raw_column(df, name)) for name in spec.name_parts)
    build = strict_display_name if strict else display_name
    return df.withColumn(spec.display_column, build(last, first, middle))


def named_owners(raw: DataFrame, spec: TableSpec = OWNERS, strict_name: bool = False) -> DataFrame:
    """Owners with text key, title-cased names, display name, trimmed text and clean headers."""
    done = (raw_column(raw, spec.key), *[raw_column(raw, n) for n in spec.name_parts], spec.display_column)
    return (
        raw.transform(key_to_string, spec)
        .transform(title_case_names, spec)
        .transform(with_display_name, spec, strict_name)
        .transform(trim_strings, done)
        .transform(normalize_column_names)
    )


def clean_owners(raw: DataFrame, spec: TableSpec = OWNERS, strict_name: bool = False) -> DataFrame:
    """Clean an owners extract; see the module docstring for the steps."""
    return named_owners(raw, spec, strict_name).transform(dedupe_rows)


def typed_licenses(raw: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """Trimmed, renamed and typed licenses, before the key filter and deduplication."""
    return (
        raw.transform(trim_strings)
        .transform(normalize_column_names)
        .transform(parse_dates, spec.date_columns, spec.date_format)
        .transform(parse_ints, spec.int_columns)
        .transform(parse_doubles, spec.double_columns)
    )


def keyed_licenses(raw: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """Typed licenses that carry both keys; repeated rows still present.

    A key that is NULL after trimming or typing was NULL or unusable as read, so
    the raw keys' NULL tests are applied first as well: they reach the Parquet
    reader as pushed filters, and rows without keys are dropped before the other
    columns are trimmed and typed. The exact test still runs after typing.
    """
    present = drop_null_keys(raw, [raw_column(raw, key) for key in spec.required])
    return typed_licenses(present, spec).transform(drop_null_keys, list(spec.required))


def clean_licenses(raw: DataFrame, spec: TableSpec = LICENSES) -> DataFrame:
    """Clean a licenses extract; see the module docstring for the steps."""
    return keyed_licenses(raw, spec).transform(dedupe_rows)
