"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered_columns: bool = True) -> int:
    names, expected = duckdb_result(folder, sql)
    if ordered_columns:
        assert df.columns == names, (df.columns, names)
    else:
        assert sorted(df.columns) == sorted(names)
        df = df.select(*names)
    got = Counter(tuple(_norm(v) for v in row) for row in rows_of(df))
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
    return sum(got.values())
