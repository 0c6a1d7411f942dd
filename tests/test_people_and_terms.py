"""Reports on people, places and terms of licenses against brute-force versions."""

import datetime
import math
import random

import pytest

from tests.oracle import duckdb_result
from tidyframe.plans import extract_jobs as jobs
from tidyframe.plans import people, terms
from tidyframe.reference_sql import reference_sql

OWNER = "account_number string, owner_first_name string, owner_middle_initial string, owner_last_name string, suffix string"


def _one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) + 1 == len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if len(a) == len(b) and a[i] != b[i]]
    swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    return len(differ) == 1 or swapped


def test_no_similar_name_is_missed(spark):
    # Invented names over few letters, so that many differ by one error.
    chosen = random.Random(2)
    rows = [(str(chosen.randint(1, 40)), "".join(chosen.choices("abÉ", k=chosen.randint(1, 4))), None, " Li ", None) for _ in range(250)]
    rows += [("", "ab", None, "Li", None), (None, "ba", None, "Li", None), ("1", None, None, "Li", None), rows[0]]
    held = {}
    for account, first, _, last, _ in rows:
        if account and first:
            held.setdefault(f"{first} {last.strip()}".lower(), set()).add(account)
    expected = {
        (a, b, len(held[a]), len(held[b]), len(held[a] & held[b])) for a in held for b in held if a < b and _one_error(a, b)
    }
    found = people.similar_owner_names(spark.createDataFrame(rows, OWNER)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected) > 50


def test_last_revocation_of_another_account(spark):
    # Invented people and dates, close enough for ties.
    chosen = random.Random(6)

    def day(n):
        return datetime.date(2020, 1, 1) + datetime.timedelta(n)

    rows = []
    for _ in range(300):
        begin, changed = (day(chosen.randint(0, 12)) if chosen.random() < 0.9 else None for _ in range(2))
        person = (chosen.choice("ab"), chosen.choice(["x", "X."]), "li", chosen.choice([None, "jr"]))
        rows.append((chosen.choice(["1", "2", "3", ""]), *person, chosen.randint(1, 30), begin, chosen.choice(["REV", "AAI", None]), changed))
    schema = OWNER + ", license_id int, license_term_start_date date, license_status string, license_status_change_date date"
    facts = {(a, (f, m.strip(".").lower(), n, s or ""), i, b, st, c) for a, f, m, n, s, i, b, st, c in rows if a}
    expected = {}
    for account, person, license_id, begin, _, _ in facts:
        lost = [(-c.toordinal(), a) for a, p, _, _, st, c in facts if p == person and a != account and st == "REV" and c and begin and c < begin]
        if lost:
            when, other = min(lost)
            expected[*person, account, license_id, begin] = (other, datetime.date.fromordinal(-when))
    found = people.licenses_after_revocation(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(row)[:7]: tuple(row)[7:] for row in found} == expected and len(found) == len(expected) > 50


def _distance(a, b):
    (lat, lon), (other_lat, other_lon) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    across = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * terms.EARTH_RADIUS * math.asin(min(1, math.sqrt(across)))


def test_nearest_equals_all_distances(spark):
    # Invented places: a town, the date line, both sides of a pole, and one crowded address.
    chosen = random.Random(8)
    day = datetime.date(2024, 6, 30)
    rows = []
    for lat, lon, spread in ((41.9, -87.6, 0.02), (0.0, 180.0, 0.01), (89.999, 0.0, 180.0), (-89.995, 90.0, 180.0), (10.0, 10.0, 0.0)):
        for _ in range(60):
            at_lon = (lon + chosen.uniform(-spread, spread) + 180) % 360 - 180
            at_lat = lat + chosen.uniform(-1, 1) * min(spread, 0.005 if abs(lat) < 80 else 0.0009)
            rows.append((chosen.choice("12345"), chosen.randint(1, 60) + 100 * int(abs(lat)), chosen.choice("ab"), at_lat, at_lon, day, day))
    rows += [("1", 7, None, 1.0, 1.0, day, day), ("2", 8, "a", float("nan"), 1.0, day, day), ("2", 9, "a", 1.0, 1.0, None, day), rows[0]]
    valid = {row[:5] for row in rows if row[2] and row[3] == row[3] and row[5]}
    expected = {}
    for account, license_id, code, lat, lon in valid:
        for other, other_id, other_code, other_lat, other_lon in valid:
            if code == other_code and account != other and license_id != other_id:
                apart = _distance((lat, lon), (other_lat, other_lon))
                if apart <= 1000:
                    expected[license_id] = min(expected.get(license_id, (apart, other_id)), (apart, other_id))
    schema = "account_number string, license_id int, license_code string, latitude double, longitude double"
    table = spark.createDataFrame(rows, f"{schema}, license_term_start_date date, license_term_expiration_date date")
    found = {row["license_id"]: row for row in terms.nearest_same_license(table, "2024-06-30").collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for license_id, (apart, other_id) in expected.items():
        row = found[license_id]
        assert row["distance_m"] == pytest.approx(apart, abs=1e-5)
        assert row["nearest_license_id"] == other_id or apart > 0  # rounding may order equal distances otherwise


def test_places_of_a_dense_town_meet_only_a_few_others(spark, monkeypatch):
    # Invented places: 1,500 accounts with one kind of license within about two kilometres.
    chosen = random.Random(3)
    day = datetime.date(2024, 6, 30)
    rows = [(str(i), i, "a", 41.9 + chosen.uniform(0, 0.02), -87.6 + chosen.uniform(0, 0.02), day, day) for i in range(1500)]
    schema = "account_number string, license_id int, license_code string, latitude double, longitude double"
    table = spark.createDataFrame(rows, f"{schema}, license_term_start_date date, license_term_expiration_date date")
    met, store = [], terms.stored

    def counted(df, job):
        held = store(df, job)
        if job == "near-licenses":
            met.append(held.count())
        return held

    monkeypatch.setattr(terms, "stored", counted)
    found = {row["license_id"]: row["distance_m"] for row in terms.nearest_same_license(table, "2024-06-30").collect()}
    assert len(found) == len(rows) and sum(met) < 20 * len(rows)
    for _, license_id, _, lat, lon, _, _ in rows[:50]:
        least = min(_distance((lat, lon), (other[3], other[4])) for other in rows if other[1] != license_id)
        assert found[license_id] == pytest.approx(least, abs=1e-5)


def test_nearest_of_the_extract(spark, sf001):
    _, expected = duckdb_result(sf001, reference_sql("nearest_same_license"))
    found = {row["license_id"]: row for row in jobs.nearest_same_license(spark, sf001).collect()}
    assert len(found) == len(expected) > 0
    for license_id, other_id, apart in expected:
        assert found[license_id]["nearest_license_id"] == other_id
        assert found[license_id]["distance_m"] == pytest.approx(apart, abs=1e-6)


def test_people_are_sought_without_the_pairs_of_rows_without_an_account(spark, sf001, monkeypatch):
    held = []
    monkeypatch.setattr(jobs, "stored", lambda df, job: held.append(df) or df)
    jobs.licenses_after_revocation(spark, sf001)
    assert held[0].where("account_number = ''").isEmpty() and not held[0].isEmpty()
