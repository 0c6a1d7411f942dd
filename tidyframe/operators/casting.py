"""Typing text columns in place: dates, 32-bit ints and doubles.

A listed column the table does not have is skipped, so one column list serves
extracts whose files carry different subsets of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame

from tidyframe.functions.parsing import DATE_FORMAT, parse_date, parse_double, parse_int
from tidyframe.functions.text import column


def _retype(df: DataFrame, columns: Iterable[str], parser: Callable[[Column], Column]) -> DataFrame:
    present = [name for name in columns if name in df.columns]
    if not present:
        return df
    return df.withColumns({name: parser(column(name)) for name in present})


def parse_dates(df: DataFrame, columns: Iterable[str], fmt: str = DATE_FORMAT) -> DataFrame:
    """Turn the listed text columns into dates; values not exactly in ``fmt`` become NULL."""
    return _retype(df, columns, lambda c: parse_date(c, fmt))


def parse_ints(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the listed text columns into 32-bit ints; anything but sign and digits becomes NULL."""
    return _retype(df, columns, parse_int)


def parse_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the listed text columns into doubles; non-numeric text becomes NULL."""
    return _retype(df, columns, parse_double)
