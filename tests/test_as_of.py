"""What was last known at a point in time, and the owners on file when a license was delivered."""

import random

import pytest

from tests.oracle import assert_same_rows, rows_of
from tidyframe.operators.as_of import last_known
from tidyframe.plans import extract_jobs
from tidyframe.reference_sql import reference_sql


def test_last_known_equals_a_search_for_each_row(spark):
    pick = random.Random(5)
    keys = ["hot"] * 6 + ["a", "b", None]
    points = [(pick.choice(keys), pick.choice([None, *range(12)])) for _ in range(200)]
    events = [(pick.choice(keys), pick.choice([None, *range(2, 12, 3)]), pick.choice([None, 1, 2, 3])) for _ in range(25)]
    expected = set()
    for key, at in points:
        earlier = [(t, v) for k, t, v in events if None not in (key, at, t, v) and k == key and t <= at]
        if earlier:
            expected.add((key, at, max(earlier)[1]))
    found = last_known(
        spark.createDataFrame(points, "key string, at int"), spark.createDataFrame(events, "key string, at int, run int"), "key", "at", "run"
    )
    assert expected and sorted(rows_of(found)) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_owners_on_file_at_delivery(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(extract_jobs.api_license_owners(spark, path), path, reference_sql("owners_at_delivery"))
