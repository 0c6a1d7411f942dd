"""Publishing the five datasets: in place, atomically through the manifest, and retried."""

import pytest
from tidyframe.plans import snapshot

OWNERS_DDL = "account_number string, legal_name string, owner_first_name string, owner_middle_initial string, owner_last_name string, title string"
LICENSES_DDL = "id string, license_id string, account_number string, legal_name string"

# Made-up owner and license rows for the tests.
OWNERS = [("1", "ACME", "ANA", "M", "ONEIL", "PRESIDENT"), ("2", "BETA", "BO", None, "LEE", "OWNER")]
LICENSES = [("10-1", "10", "1", None), ("11-1", "11", "2", "BETA"), ("12-1", "x12", "2", "BETA")]


def _inputs(spark, licenses=LICENSES):
    return spark.createDataFrame(OWNERS, OWNERS_DDL), spark.createDataFrame(licenses, LICENSES_DDL)


def test_retries_rerun_until_success():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("stopped")
        return "done"

    assert snapshot.with_retries(flaky, retries=3, delay_seconds=0) == "done" and len(calls) == 3
    calls.clear()
    with pytest.raises(RuntimeError):
        snapshot.with_retries(lambda: calls.append(1) or (_ for _ in ()).throw(RuntimeError("x")), 2, 0)
    assert len(calls) == 3


def test_catalog_lists_what_was_written(spark, tmp_path):
    owners, licenses = _inputs(spark)
    base = str(tmp_path / "snap")
    paths = snapshot.write_snapshot(spark, owners, licenses, base)
    rows = {r.dataset: (r.location, r.rows, r.columns) for r in snapshot.catalog(spark, paths).collect()}
    assert rows[snapshot.RAW_OWNERS] == (f"{base}/{snapshot.RAW_OWNERS}", 2, 6)
    assert rows[snapshot.RAW_LICENSES] == (f"{base}/{snapshot.RAW_LICENSES}", 3, 4)
    assert rows[snapshot.OWNERS][1:] == (2, 7)
    assert rows[snapshot.LICENSES][1:] == (2, 4)
    assert rows[snapshot.MERGED][1:] == (2, 9)
