"""Approximate reports stay within their stated error on the daily tables."""

import os

from pyspark.sql import functions as F

from tidyframe.plans import extract_jobs as jobs


def test_approx_distinct_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    est = jobs.approx_distinct_licenses(spark, folder).collect()[0]
    merged = jobs.license_owners(spark, folder)
    exact = merged.agg(F.count_distinct("license_id"), F.count_distinct("account_number")).collect()[0]
    assert abs(est.est_license_ids - exact[0]) <= 0.05 * exact[0]
    assert abs(est.est_accounts - exact[1]) <= 0.05 * exact[1]


def test_heavy_accounts_hold_at_least_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    licenses = jobs.clean_licenses(spark, folder)
    total = licenses.count()
    exact = {r.account_number: r["count"] for r in licenses.groupBy("account_number").count().collect()}
    got = {r.account_number: r.est_rows for r in jobs.approx_top_accounts(spark, folder).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.009 * total and abs(v - exact[k]) <= total / 1000 for k, v in got.items())


def test_top_accounts_rank_by_fanout(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    top = jobs.top_accounts_by_fanout(spark, folder).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 20
    keys = [(-r.merged_rows, r.account_number) for r in top]
    assert keys == sorted(keys)
    assert all(r.merged_rows == r.license_rows * max(1, r.owner_rows) for r in top)


def test_names_count_shared_license_ids_once(spark):
    from tidyframe.plans import cleaning, merging, reports

    # Made-up rows: license 100 is held by accounts a and b; account a is hot.
    licenses = cleaning.clean_licenses(
        spark.createDataFrame(
            [(f"{i}", str(i), "a") for i in range(50)]
            + [("x", "100", "a"), ("y", "100", "b"), ("z", "101", "b"), ("w", "102", "c")],
            "id string, license_id string, account_number string",
        )
    )
    owners = cleaning.clean_owners(
        spark.createDataFrame(
            [("a", "DOE", "JO", None), ("a", "ROE", "AL", None), ("b", "DOE", "JO", None),
             ("c", "LEE", "KIM", None), ("d", "DOE", "JO", None), ("c", None, None, None)],
            "account_number string, owner_last_name string, owner_first_name string, owner_middle_initial string",
        )
    )
    got = {tuple(r) for r in reports.licenses_per_owner_name(licenses, owners).collect()}
    merged = merging.license_owners(licenses, owners).where("full_name is not null and full_name <> ''")
    brute = {
        tuple(r)
        for r in merged.groupBy("full_name")
        .agg(F.count_distinct("license_id").cast("bigint"), F.count_distinct("account_number").cast("bigint"))
        .collect()
    }
    assert got == brute == {("Doe, Jo", 52, 2), ("Lee, Kim", 1, 1), ("Roe, Al", 51, 1)}
