"""A stored table that deliveries update, and the clean licenses kept current by it."""

import os

import pytest

from tests.oracle import assert_same_rows, rows_of
from tidyframe.plans import extract_jobs, keyed_table
from tidyframe.reference_sql import reference_sql

COLUMNS = "id string, name string, value double, note string"


def _files(base):
    return {os.path.join(d, f) for d, _, names in os.walk(base) for f in names if f.startswith("part-")}


def test_updates_rewrite_only_touched_buckets(spark, tmp_path):
    base = f"{tmp_path}/table"
    rows = [("a", "x", 1.0, "one"), ("a", "y", 1.0, "one"), ("b", None, None, None), (None, "n", 0.0, None), ("c", "z", 3.0, "")]
    keyed_table.create(spark.createDataFrame(rows, COLUMNS), base, "id", buckets=16)

    def held():
        return sorted(rows_of(keyed_table.read(spark, base)), key=str)

    assert held() == sorted(rows, key=str)
    changes = spark.createDataFrame(
        [("a", "new", None), ("d", "added", 4.0), ("e", None, 5.0), (None, "no key", 6.0)], "id string, name string, value double"
    )
    before = _files(f"{base}/versions")
    keyed_table.update(changes, base, required=["name"])
    after = [("a", "new", 1.0, "one"), ("b", None, None, None), (None, "n", 0.0, None), ("c", "z", 3.0, ""), ("d", "added", 4.0, None)]
    assert held() == sorted(after, key=str)
    touched = {row[0] for row in changes.where("id is not null").select(keyed_table._bucket("id", 16)).collect()}
    written = _files(f"{base}/versions") - before
    assert before <= _files(f"{base}/versions")
    assert written and all(any(f"{keyed_table.BUCKET}={b}/" in path for b in touched) for path in written)

    keyed_table.update(changes, base, required=["name"])
    assert held() == sorted(after, key=str)
    keyed_table.update(changes.where("false"), base)
    assert held() == sorted(after, key=str)
    with pytest.raises(ValueError, match="already"):
        keyed_table.create(changes, base, "id")


def test_an_empty_table_can_be_filled(spark, tmp_path):
    base = f"{tmp_path}/empty"
    keyed_table.create(spark.createDataFrame([], COLUMNS), base, "id", buckets=4)
    assert rows_of(keyed_table.read(spark, base)) == []
    keyed_table.update(spark.createDataFrame([("a", "x")], "id string, name string"), base)
    assert rows_of(keyed_table.read(spark, base)) == [("a", "x", None, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_licenses_kept_current(spark, folder, request):
    path = request.getfixturevalue(folder)
    updated = extract_jobs.update_licenses_from_api(spark, path)
    assert assert_same_rows(updated, path, reference_sql("licenses_after_api_updates"))


def test_updated_rows_move_once(spark):
    held = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z"), (None, "n")], "id string, name string")
    changes = spark.createDataFrame([("a", "new"), ("c", "added")], "id string, name string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        after = keyed_table._changed_rows(held, changes, "id", [])
        plan = after._jdf.queryExecution().executedPlan().toString()
        assert sorted(rows_of(after), key=str) == sorted([("a", "new"), ("b", "z"), (None, "n"), ("c", "added")], key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Exchange" not in plan[plan.index("Union") : plan.index("SortMergeJoin")]
