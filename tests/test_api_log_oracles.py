"""API page-log queries agree with their plain-SQL statements."""

import pytest

from tests.oracle import assert_same_rows
from tidyframe.plans import extract_jobs as jobs
from tidyframe.reference_sql import reference_sql

CASES = [
    (jobs.fetch_owner_records, "api_owner_records"),
    (jobs.fetch_license_records, "api_license_records"),
    (jobs.paged_json_scan, "api_record_fields"),
    (jobs.api_page_overlap_report, "api_run_overlap"),
    (jobs.api_fetch_runs_summary, "api_fetch_runs_summary"),
]


@pytest.mark.parametrize("folder_name", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), folder, reference_sql(sql_name))
