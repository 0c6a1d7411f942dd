"""Laws of the operators, checked on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidyframe.operators import (
    dedupe_rows,
    normalize_column_names,
    trim_strings,
)
from tidyframe.plans import cleaning, merging

TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "a", " a", "a ", "\ta", "A b", "007", " 7 ", " x"]))
KEYS = st.one_of(st.none(), st.sampled_from(["", "1", "2", " 2", "3"]))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT), max_size=12))
def test_trim_and_dedupe_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = trim_strings(df)
    assert _bag(trim_strings(once)) == _bag(once)
    distinct = dedupe_rows(df)
    assert _bag(dedupe_rows(distinct)) == _bag(distinct)
    assert set(_bag(distinct)) == set(_bag(df)) and max(_bag(distinct).values(), default=1) == 1


def test_normalize_names_is_idempotent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Account  Number ` int, `Owner.Title` int, `x` int")
    once = normalize_column_names(df)
    assert once.columns == ["account__number", "owner.title", "x"]
    assert normalize_column_names(once).columns == once.columns


@SETTINGS
@given(
    st.lists(st.tuples(KEYS, st.sampled_from(["10", "11", "x"])), max_size=10),
    st.lists(st.tuples(KEYS, TEXT), max_size=10),
)
def test_merge_rows_are_license_rows_times_matching_owners(spark, license_rows, owner_rows):
    licenses = cleaning.clean_licenses(
        spark.createDataFrame(
            [(f"{lid}-{i}", lid, key) for i, (key, lid) in enumerate(license_rows)],
            "id string, license_id string, account_number string",
        )
    )
    owners = cleaning.clean_owners(
        spark.createDataFrame(
            [(key, last, "Jo", None) for key, last in owner_rows],
            "account_number string, owner_last_name string, owner_first_name string, owner_middle_initial string",
        )
    )
    owner_keys = Counter(r.account_number for r in owners.collect() if r.account_number is not None)
    expected = sum(max(1, owner_keys.get(r.account_number, 0)) for r in licenses.collect())
    merged = merging.license_owners(licenses, owners)
    assert merged.count() == expected
    again = merging.license_owners(licenses.repartition(3), owners.repartition(5))
    assert _bag(again) == _bag(merged)
