"""The merge survives one account holding a third of the license rows."""

from pyspark.sql import functions as F

from tidyframe.operators import joins
from tidyframe.plans import cleaning, merging, reports, snapshot

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
}


def _tables(spark):
    # Made-up rows: account "hot" holds a third of the licenses.
    rows = [(f"{i}-a", str(i), "hot" if i % 3 == 0 else str(i % 200)) for i in range(6000)]
    licenses = cleaning.clean_licenses(spark.createDataFrame(rows, "id string, license_id string, account_number string"))
    owners = cleaning.clean_owners(
        spark.createDataFrame(
            [("hot", "DOE", "JO", None), ("hot", "ROE", "AL", "B")]
            + [(str(i), "LEE", "KIM", None) for i in range(200)]
            + [("no-license", "POE", "ED", None)],
            "account_number string, owner_last_name string, owner_first_name string, owner_middle_initial string",
        )
    )
    return licenses, owners


def _split_plan(spark, build):
    previous = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        df = build()
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        return rows, plan
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_hot_account_partition_is_split(spark):
    licenses, owners = _tables(spark)
    rows, plan = _split_plan(spark, lambda: merging.license_owners(licenses, owners))
    assert len(rows) == 2000 * 2 + 4000
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_account_on_the_joined_side_is_split_too(spark):
    licenses, owners = _tables(spark)
    rows, plan = _split_plan(spark, lambda: merging.owner_licenses(owners, licenses))
    assert len(rows) == 2 * 2000 + 200 * 20 + 1
    assert sum(1 for r in rows if r.account_number == "no-license" and r.license_id is None) == 1
    assert "SortMergeJoin(skew=true)" in plan


def test_pairs_of_a_key_with_many_rows_on_both_sides_are_made_by_many_tasks(spark):
    # Made-up rows: 300 licenses and 200 owners without an account number, which all match.
    licenses = spark.createDataFrame([(f"l{i}", "") for i in range(300)] + [("m", "1"), ("n", None)], "id string, account_number string")
    owners = spark.createDataFrame([("", f"t{i}") for i in range(200)] + [("1", "a"), ("2", "b"), (None, "c")], "account_number string, title string")
    previous = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    try:
        for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"):
            spark.conf.set(key, SKEW_SETTINGS[key])
        for merge, alone in ((merging.license_owners(licenses, owners), 1), (merging.owner_licenses(owners, licenses), 2)):
            counts = merge.groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in counts) == 300 * 200 + 1 + alone
            assert max(r["count"] for r in counts) < 300 * 200 / 2
            assert merge.where("account_number = ''").distinct().count() == 300 * 200
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_pairs_are_spread_although_their_rows_are_few_bytes(spark):
    # Made-up rows: 300 licenses and 200 owners without an account number, small enough for one task to read.
    licenses = spark.createDataFrame([(f"l{i}", "") for i in range(300)] + [("m", "1")], "id string, account_number string")
    owners = spark.createDataFrame([("", f"t{i}") for i in range(200)] + [("2", "b")], "account_number string, title string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(threshold)
    try:
        spark.conf.set(threshold, "-1")
        for merge in (merging.license_owners(licenses, owners), merging.owner_licenses(owners, licenses)):
            counts = [r["count"] for r in merge.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(counts) == 300 * 200 + 1
            assert max(counts) < 300 * 200 / 2
    finally:
        spark.conf.set(threshold, previous)


def test_publishing_gives_more_pairs_more_tasks(spark, tmp_path, monkeypatch):
    # Made-up rows: 400 licenses and 400 owners without an account number, which all match.
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 2000, raising=False)
    licenses = spark.createDataFrame([(f"l{i}", str(i), "") for i in range(400)], "id string, license_id string, account_number string")
    owners = spark.createDataFrame(
        [("", f"T{i}", "JO", None) for i in range(400)],
        "account_number string, owner_last_name string, owner_first_name string, owner_middle_initial string",
    )
    paths = snapshot.write_snapshot(spark, owners, licenses, str(tmp_path))
    files = spark.read.parquet(paths[snapshot.MERGED]).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 400 * 400
    assert max(r["count"] for r in files) < 400 * 400 / 10  # a share of all pairs that 8 shuffle partitions cannot reach


def test_ownerless_licenses_of_a_hot_account_are_found_by_many_tasks(spark):
    # Made-up rows: most licenses belong to one account, which has no owner.
    licenses = spark.createDataFrame([(f"l{i}", "hot") for i in range(1000)] + [("m", "1"), ("n", None)], "id string, account_number string")
    owners = spark.createDataFrame([("1", "a"), ("1", "b"), (None, "c")], "account_number string, title string")
    previous = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    try:
        for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"):
            spark.conf.set(key, SKEW_SETTINGS[key])
        found = reports.ownerless_licenses(licenses, owners)
        counts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(counts) == 1001 and max(counts) < 500
        assert found.columns == licenses.columns
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
