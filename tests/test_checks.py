"""Validation checks: every failure is a report row; the gate raises once, listing all."""

import pytest
from tidyframe.operators.columns import HeaderCollisionError, header_collisions, normalize_column_names
from tidyframe.plans import cleaning, snapshot
from tidyframe.sources.csv import read_csv_inferred, read_csv_strict


def _table(spark, rows, ddl):
    return spark.createDataFrame(rows, ddl)


def test_validation_report_scans_each_dataset_once(spark, tmp_path):
    df = _table(spark, [("1", 5)], "account_number string, license_id int")
    paths = {}
    for name in snapshot.DATASETS:
        paths[name] = str(tmp_path / name)
        df.write.parquet(paths[name])
    report = snapshot.validate_snapshot(spark, paths)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(snapshot.DATASETS)


def test_headers_that_clean_alike_are_refused(spark):
    assert header_collisions(["Account Number", "account_number", " ACCOUNT NUMBER", "x"]) == {
        "account_number": [" ACCOUNT NUMBER", "Account Number", "account_number"]
    }
    df = _table(spark, [(1, 2)], "`Account Number` int, account_number int")
    with pytest.raises(HeaderCollisionError):
        normalize_column_names(df)


def test_header_with_a_dot_is_handled(spark):
    df = _table(spark, [(" a ", "x")], "`Legal.Name` string, `Owner Title` string")
    out = cleaning.trim_strings(df).transform(normalize_column_names)
    assert out.columns == ["legal.name", "owner_title"] and out.collect()[0][0] == "a"


def test_strict_csv_fails_on_wrong_field_counts(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "long.csv").write_text("A,B\n1,2\n3,4,5\n")
    (tmp_path / "short.csv").write_text("A,B\n1,2\n3\n")
    for name in ("long.csv", "short.csv"):
        with pytest.raises(Exception):
            read_csv_strict(spark, str(tmp_path / name)).collect()


def test_lenient_csv_pads_and_truncates(spark, tmp_path):
    (tmp_path / "owners.csv").write_text("A,B\n1,2\n3\n4,5,6\n")
    rows = [tuple(r) for r in read_csv_inferred(spark, str(tmp_path / "owners.csv")).collect()]
    assert rows == [(1, 2), (3, None), (4, 5)]


def test_empty_csv_fields_read_as_null_but_spaces_stay(spark, tmp_path):
    (tmp_path / "l.csv").write_text('A,B,C\n,"","  "\n')
    row = read_csv_strict(spark, str(tmp_path / "l.csv")).collect()[0]
    assert tuple(row) == (None, None, "  ")


def test_owner_recipe_needs_its_name_columns(spark):
    df = _table(spark, [("1", "x")], "account_number string, owner_last_name string")
    with pytest.raises(ValueError):
        cleaning.clean_owners(df)


def test_license_recipe_skips_absent_typed_columns(spark):
    df = _table(spark, [(" 10 ", "1", "01/05/2020")], "`LICENSE ID` string, `ACCOUNT NUMBER` string, `DATE ISSUED` string")
    out = cleaning.clean_licenses(df)
    assert out.dtypes == [("license_id", "int"), ("account_number", "string"), ("date_issued", "date")]


def test_single_line_mode_refuses_a_value_with_a_line_break(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "ok.csv").write_text('A,B\n1,"x, y"\n2,z\n')
    rows = [tuple(r) for r in read_csv_strict(spark, str(tmp_path / "ok.csv"), multi_line=False).collect()]
    assert rows == [("1", "x, y"), ("2", "z")]
    (tmp_path / "broken.csv").write_text('A,B\n1,"x\ny"\n')
    with pytest.raises(Exception):
        read_csv_strict(spark, str(tmp_path / "broken.csv"), multi_line=False).collect()
