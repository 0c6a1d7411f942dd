"""Values and files that lie just outside what a rule accepts; all of them are made up."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tidyframe.functions.parsing import parse_date, parse_double, parse_int
from tidyframe.plans import cleaning, merging, reports
from tidyframe.sources.csv import read_csv_strict
from tidyframe.streaming.api import release_complete_runs, released_records

LOG_DDL = (
    "fetch_id bigint, endpoint string, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, logged_at timestamp_ntz, http_status int, body string"
)


def _page(offset, *ids, run=1):
    at = datetime(2026, 11, 1, 8)
    return (run, "owners", offset, 2, at, at, 200, json.dumps([{"id": str(i)} for i in ids]))


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_a_closing_line_break_is_no_part_of_a_value(spark, end):
    rows = spark.createDataFrame([("5" + end, "01/05/2020" + end, "1.5" + end, "nan" + end)], "i string, d string, f string, n string")
    assert rows.select(parse_int(F.col("i")), parse_date(F.col("d")), parse_double(F.col("f")), parse_double(F.col("n"))).first() == (None,) * 4


def test_split_strict_files_fail_on_bad_records_whatever_is_read(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("a,b\n1,2\n3\n")
    rows = read_csv_strict(spark, str(tmp_path / "bad.csv"), multi_line=False)
    for action in (rows.count, rows.select("a").collect):
        with pytest.raises(Exception, match="MALFORMED"):
            action()


def test_unreadable_stream_state_fails_the_batch(spark, tmp_path):
    state, sink = tmp_path / "state", tmp_path / "sink"
    process = release_complete_runs(str(state), str(sink))
    process(spark.createDataFrame([_page(0, 1, 2)], LOG_DDL), 0)
    held = next(state.glob("pages/run=1/batch_id=0/part-*.parquet"))
    good = held.read_bytes()
    held.write_bytes(b"deliberately broken")
    held.with_name(f".{held.name}.crc").unlink()
    last = spark.createDataFrame([_page(2, 3)], LOG_DDL)
    with pytest.raises(Exception, match="part-"):
        process(last, 1)
    held.write_bytes(good)
    process(last, 1)
    process(spark.createDataFrame([_page(2, 3)], LOG_DDL), 2)
    assert sorted(r.value for r in released_records(spark, str(sink)).collect()) == list("123")


def test_a_batch_reads_only_the_runs_it_touches(spark, tmp_path):
    process = release_complete_runs(str(tmp_path / "state"), str(tmp_path / "sink"))
    process(spark.createDataFrame([_page(0, 1, 2, run=7)], LOG_DDL), 0)
    for held in (tmp_path / "state/pages/run=7/batch_id=0").glob("part-*"):
        held.write_bytes(b"deliberately broken")
    process(spark.createDataFrame([_page(0, 3, run=8)], LOG_DDL), 1)
    assert [r.value for r in released_records(spark, str(tmp_path / "sink")).collect()] == ["3"]


def test_a_status_sent_again_goes_on(spark):
    days = [date(2026, 1, d) for d in range(1, 6)]
    rows = [(1, "AAI", days[0]), (1, "AAI", days[1]), (1, "REV", days[2]), (1, "AAI", days[3]), (2, None, days[4])]
    sent = spark.createDataFrame(rows, "license_id int, license_status string, license_status_change_date date")
    assert sorted(map(tuple, reports.license_status_history(sent).collect())) == [
        (1, 1, "AAI", days[0], days[2]),
        (1, 2, "REV", days[2], days[3]),
        (1, 3, "AAI", days[3], None),
    ]
    latest = reports.latest_license_status(sent.where("license_id = 1")).first()
    assert (latest.license_status, latest.license_status_change_date) == ("AAI", days[3])


def test_ids_in_the_api_and_in_the_extract(spark):
    api = spark.createDataFrame([("1",), ("02",), ("2",), ("9",), ("x",), (None,)], "license_id string")
    extract = spark.createDataFrame([(1,), (2,), (2,), (3,)], "license_id int")
    assert tuple(reports.api_extract_reconciliation(api, extract).first()) == (3, 3, 2, 1, 1)


def test_owner_rows_that_name_one_person(spark):
    rows = [
        ("1", "Jo", "M.", "Doe", None, "CEO"), ("1", "JO ", "m", "doe", "", "CFO"), ("1", "Jo", "M.", "Doe", None, "CTO"),
        ("1", "Jo", "N", "Doe", None, "CEO"), ("2", "Jo", "M", "Doe", None, "CEO"), (None, "A", "", "B", "", "X"),
        (None, "A", "", "B", "", "Y"), ("3", None, "X", " ", None, "A"), ("3", None, "X", "", None, "B"),
    ]
    ddl = "account_number string, owner_first_name string, owner_middle_initial string, owner_last_name string, suffix string, title string"
    found = reports.owner_name_variants(spark.createDataFrame(rows, ddl)).collect()
    assert list(map(tuple, found)) == [("1", "jo", "m", "doe", "", 3, 2)]


def test_a_hot_owner_account_merges_exactly(spark):
    licenses = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), (None, "d")], "account_number string, id string")
    owners = spark.createDataFrame([("1", f"t{i}") for i in range(50)], "account_number string, title string")
    merged = [merging.license_owners(licenses, owners, split_right=split) for split in (True, False)]
    assert sorted(map(str, merged[0].collect())) == sorted(map(str, merged[1].collect()))
    assert merged[0].count() == 102


def test_padded_owner_keys_join_when_read_as_text(spark, tmp_path):
    (tmp_path / "owners.csv").write_text("ACCOUNT NUMBER,Owner Last Name\n 007 ,DOE\n1,LEE\n")
    owners = read_csv_strict(spark, str(tmp_path / "owners.csv"))
    keys = cleaning.clean_owners(owners.withColumns({c: F.lit(None).cast("string") for c in ("Owner First Name", "Owner Middle Initial")}))
    assert sorted(r.account_number for r in keys.collect()) == ["007", "1"]
