"""A hand-sized case from the two CSV files to the merged rows, column order included."""

from datetime import date

import pytest

from tidyframe.plans import cleaning, merging
from tidyframe.sources.csv import read_csv_inferred, read_csv_strict

# Every row below is made up for this test.
OWNERS_CSV = """Account Number,Legal Name,Owner First Name,Owner Middle Initial,Owner Last Name,Title
1,ACME LLC,ANA,m,O'NEIL,PRESIDENT
1,ACME LLC," ana ",M,o'neil," PRESIDENT"
1,ACME LLC,BO,,SMITH-JONES,SECRETARY
2,BETA INC,,,,SHAREHOLDER
3,GAMMA CO,,q,,MEMBER
007,ZERO LTD,CY,,DE LA CRUZ,OWNER
,NO KEY LLC,DI,,LEE,OWNER
"""

LICENSES_CSV = """LICENSE ID,ACCOUNT NUMBER,LEGAL NAME,WARD,DATE ISSUED,LATITUDE
10,1,"ACME ""A"", LLC",42,01/05/2020,41.88
010," 1 ","ACME ""A"", LLC",42,01/05/2020,41.880
11,2,,4.0,1/5/2020,north
12,3,"  ",7,02/30/2020,
13,007,"ZERO
LTD",,02/29/2020,41.9
14,"  ",BLANK KEY,1,12/31/1999,42
15,,NULL KEY,1,12/31/1999,42
x16,1,BAD ID,1,12/31/1999,42
"""

MERGED_COLUMNS = [
    "account_number", "legal_name", "license_id", "ward", "date_issued", "latitude",
    "owner_first_name", "owner_middle_initial", "owner_last_name", "title", "full_name",
]

EXPECTED = {
    ("1", 'ACME "A", LLC', 10, 42, date(2020, 1, 5), 41.88, "O'neil, Ana M"),
    ("1", 'ACME "A", LLC', 10, 42, date(2020, 1, 5), 41.88, "Smith-jones, Bo"),
    ("2", "BETA INC", 11, None, None, None, ""),
    ("3", "", 12, 7, None, None, "Q"),
    ("007", "ZERO\nLTD", 13, None, date(2020, 2, 29), 41.9, None),
    ("", "BLANK KEY", 14, 1, date(1999, 12, 31), 42.0, None),
}


@pytest.fixture()
def files(tmp_path):
    owners = tmp_path / "owners.csv"
    licenses = tmp_path / "licenses.csv"
    owners.write_text(OWNERS_CSV, encoding="utf-8")
    licenses.write_text(LICENSES_CSV, encoding="utf-8")
    return str(owners), str(licenses)


def _project(rows):
    return {
        (r.account_number, r.legal_name, r.license_id, r.ward, r.date_issued, r.latitude, r.full_name)
        for r in rows
    }


def test_merge_from_csv(spark, files):
    owners_csv, licenses_csv = files
    raw_owners = read_csv_inferred(spark, owners_csv)
    raw_licenses = read_csv_strict(spark, licenses_csv)
    assert raw_owners.count() == 7 and raw_licenses.count() == 8
    owners = cleaning.clean_owners(raw_owners)
    licenses = cleaning.clean_licenses(raw_licenses)
    assert owners.count() == 6 and licenses.count() == 5
    merged = merging.license_owners(licenses, owners)
    assert merged.columns == MERGED_COLUMNS
    rows = merged.collect()
    assert len(rows) == 6
    assert _project(rows) == EXPECTED


def test_strict_name_variant(spark, files):
    owners_csv, licenses_csv = files
    owners = cleaning.clean_owners(read_csv_inferred(spark, owners_csv), strict_name=True)
    merged = merging.license_owners(cleaning.clean_licenses(read_csv_strict(spark, licenses_csv)), owners)
    named = sorted(r.full_name for r in merged.collect() if r.full_name is not None)
    assert named == ["O'neil,Ana M"]


def test_one_padded_owner_key_makes_inferred_keys_decimal(spark, tmp_path):
    # Made-up owners file: the second key carries a leading space.
    path = tmp_path / "owners.csv"
    path.write_text("Account Number,Owner First Name,Owner Middle Initial,Owner Last Name\n1,A,,B\n 2,C,,D\n")
    inferred = cleaning.clean_owners(read_csv_inferred(spark, str(path)))
    assert sorted(r.account_number for r in inferred.collect()) == ["1.0", "2.0"]
    typed = cleaning.clean_owners(
        read_csv_inferred(spark, str(path), schema="`Account Number` string, `Owner First Name` string, "
                          "`Owner Middle Initial` string, `Owner Last Name` string")
    )
    assert sorted(r.account_number for r in typed.collect()) == ["1", "2"]
