"""Periodic runs, frequent phrases and nearest vectors against brute-force versions."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyframe.llm import jobs, nearest_vectors, periodic_runs, phrases


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _all_runs(words, shortest):
    """Compares every two positions; a period counts if no smaller one fits the whole stretch."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if at > start and length >= max(shortest, 2 * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_of_all_periods(shortest):
    random = np.random.default_rng(shortest)
    found = 0
    for _ in range(800):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 60))
        if len(words) > 4 and random.random() < 0.5:
            begin, period = random.integers(0, len(words) - 2), random.integers(1, len(words) // 2)
            at = np.arange(len(words))
            words = words[np.where(at < begin, at, begin + (at - begin) % min(period, len(words) - begin))]
        expected = _all_runs(words.tolist(), shortest)
        assert periodic_runs.runs(words, shortest) == expected
        found += len(expected)
    assert found > 100


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n", "one", "a b c " * 4, "a b c " * 4, "x" * 90_000, "z " * 30_000, "Ä b\x1cc\t" * 7 + "end"]
    rows = [(2**60 + i, text, "clash") for i, text in enumerate(texts)] + [(None, "q " * 12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {row["doc_id"]: row for row in jobs.run_report(docs).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        words, row = _words(text), found[key]
        runs = _all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join("{},{},{}\n".format(*run) for run in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert periodic_runs.find_runs(docs.where("false")).count() == 0


def _all_phrases(rows, least, longest):
    """Counts every phrase and applies the definition word by word."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = {}
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            inside = (q for q, b in frequent.items() if len(q) > len(p) and b >= a)
            if any(q[i : i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            cuts = ((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]], totals[lang]))
        for rank, (score, a, phrase, *rest) in enumerate(sorted(ranked), 1):
            result[lang, rank] = (phrase.decode(), -a, *rest, -score)
    return result


def test_phrases_equal_counting_all(spark):
    random = np.random.default_rng(3)
    vocabulary = ["the", "The", "old", "ship", "sails", "ünder", "a", "漢字", "b\x1cc", "rare"]
    rows = [(None, "en"), ("", None), (" . ,\n", "fr"), ("one", "de")]
    for i in range(300):
        words = random.choice(vocabulary, random.integers(1, 40), p=[0.2, 0.05, 0.2, 0.2, 0.1, 0.1, 0.05, 0.05, 0.04, 0.01])
        text = "".join(w + random.choice([" ", "\t", "  ", ". ", "\n", ";"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05]) for w in words)
        rows.append((text, ["en", None, "und"][i % 3]))
    rows += [("all of this comes together always", "fr")] * 9
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(5)
    for least, longest in ((5, 5), (8, 3)):
        expected = _all_phrases(rows, least, longest)
        found = phrases.frequent_phrases(docs, 10_000, least=least, longest=longest).collect()
        assert {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found} == expected
        assert len(expected) > 50
    top = phrases.frequent_phrases(docs, 3, least=5).groupBy("lang").count().collect()
    assert max(row["count"] for row in top) == 3
    assert phrases.frequent_phrases(docs.where("false"), 10).count() == 0


def _true_neighbours(vectors, query, count):
    scores = [(-float(np.dot(np.float64(v), np.float64(vectors[query]))), key) for key, v in vectors.items() if key != query]
    return [key for _, key in sorted(scores)[:count]]


@pytest.mark.parametrize("lengths", ["equal", "varied"])
def test_most_true_neighbours_are_found(spark, lengths):
    random = np.random.default_rng(5)
    points = random.normal(size=(4_000, 24)) + 2 * random.normal(size=(40, 24)).repeat(100, 0)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "varied":
        points *= random.uniform(0.5, 2, size=(len(points), 1))
    vectors = {i: p.astype("float32") for i, p in enumerate(points)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for row in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row)
    assert len(found) == 40 and all([r["rank"] for r in rows] == list(range(1, 11)) for rows in found.values())
    hits = sum(len({r["vec_id"] for r in rows} & set(_true_neighbours(vectors, q, 10))) for q, rows in found.items())
    assert hits >= 0.9 * 400
    for query, rows in found.items():
        for row in rows:
            assert row["score"] == pytest.approx(np.dot(np.float64(vectors[query]), np.float64(vectors[row["vec_id"]])), abs=1e-12)


def test_nearest_of_odd_vectors(spark):
    unit = [1.0, 0.0, 0.0]
    rows = [(0, unit), (1, unit), (1, unit), (2, [0.5, 0.5, 0.0]), (3, None), (4, [0.0] * 3), (5, [1.0, None, 0.0])]
    rows += [(6, [float("nan"), 1.0, 0.0]), (7, [float("inf"), 1.0, 0.0]), (8, [1.0]), (9, []), (None, unit), (10, [-1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, id int")
    found = nearest_vectors.nearest_vectors(table, F.lit(True), 2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [
        (0, 1, 1.0), (0, 2, 0.5), (1, 0, 1.0), (1, 2, 0.5), (2, 0, 0.5), (2, 1, 0.5), (10, 2, -0.5), (10, 0, -1.0)
    ]
    assert nearest_vectors.nearest_vectors(table.where("false"), F.lit(True), 2).count() == 0
