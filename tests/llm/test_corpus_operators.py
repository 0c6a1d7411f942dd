"""Corpus operators against brute-force versions on small made-up documents."""

import math
import os
import re
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidyframe.llm import (
    decontamination,
    jobs,
    lattice_lm,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    preferences,
    quality_rules,
    site_quality,
    url_filter,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PROSE = "The old ship left the quiet harbour at dawn, and nobody on the pier waved to it or to the crew. "
#: Odd texts: none, empty, blank, one word, equal rows, a very long line, several scripts.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Word",
    PROSE,
    PROSE,
    PROSE + "\nMenu | Home | News | Help\n" + PROSE.upper(),
    "x" * 50_000,
    " ".join(f"w{i}" for i in range(3_000)),
    " ".join(f"w{i}" for i in range(2_990)) + " end",
    "Ünï çödé ñ ΑΣ. 漢字   tail\x1cend",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a" if i % 2 else None, "en", 1) for i, text in enumerate(TEXTS)]
    # Columns whose names clash with the operators' own.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, node int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, empty):
    for row in docs.select("text", quality_rules.judged(F.col("text")).alias("q")).collect():
        words, text = _words(row.text), row.text or ""
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row.q.n_words, row.q.word_chars, row.q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.q.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_clean_prose_is_kept_and_menus_are_not(spark):
    other = "A grey cat sat by the window and watched the rain fall on the roofs of the town."
    rows = spark.createDataFrame([(PROSE + "\nHome | News | Help | More\n" + other,), ("a | b | c | d | e | f | g\n" * 9,)], "text string")
    assert [r.text for r in quality_rules.keep_good_documents(rows).collect()] == [PROSE + "\n" + other]


def test_a_document_that_is_mostly_menu_goes(spark):
    menu = [f"Home{i} | News{i} | Sport{i} | Help{i} | More{i}\n" for i in range(6)]
    rows = spark.createDataFrame([(1, "".join(menu) + PROSE), (2, menu[0] + PROSE)], "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_good_documents(rows).collect()] == [2]


def test_documents_alike(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 1) and found[2] == (0, 2) and found[3] == (1, 3)
    assert found[5][1] == 4 and found[9][1] == 8
    assert found[8] == (2997, 8)
    assert ngram_join.similar_documents(empty).count() == 0


@pytest.mark.parametrize("percent", [85, 80])
def test_bucket_keys_miss_no_alike_pair(percent):
    import random

    import numpy as np

    rng = random.Random(5)
    for size in (6, 7, 8, 12, 13, 20, 40, 77, 150, 400):
        for _ in range(60):
            whole = [rng.getrandbits(64) for _ in range(size)]
            gone = rng.randint(0, ngram_join.most_different(2 * size, percent))
            other = whole[: size - gone // 2] + [rng.getrandbits(64) for _ in range(gone - gone // 2)]
            if 100 * (size - gone // 2) < percent * (size + gone - gone // 2):
                continue
            a, b = (ngram_join.bucket_keys(np.unique(np.array(x, "uint64")), percent) for x in (whole, other))
            assert len(np.intersect1d(a, b))


def test_one_word_more_is_alike_from_six_shingles_on(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words[:9])), (2, " ".join(words)), (3, " ".join(words[1:9])), (4, "x " + " ".join(words[:8]))]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_repeated_lines(spark, docs, empty):
    near = PROSE.replace("dawn", "dusk") * 2
    rows = spark.createDataFrame([(1, PROSE * 2 + "\nNew."), (2, near + "\nOther."), (3, "new.\nLast."), (4, PROSE * 2)], "doc_id long, text string")
    gone = {(r.doc_id, r.line) for r in line_dedup.repeated_lines(rows).collect()}
    assert gone == {(2, 0), (3, 0), (4, 0)}
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert left == {1: PROSE * 2 + "\nNew.", 2: "Other.", 3: "Last."}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.repeated_lines(empty).count() == 0


def test_near_copies_meet_around_a_common_passage(spark):
    import random

    rng = random.Random(3)

    def letters(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n)).replace("  ", "x").strip() + "."

    lines = []
    for _ in range(150):
        own = letters(45)
        lines += [(PROSE * 2)[:95].lower() + own, (PROSE * 2)[:95].lower() + own[:-12] + letters(8)]
    found = line_dedup.alike_lines(spark.createDataFrame([(line,) for line in lines], "text string"))
    group = {r.node: r.component for r in found.collect()}
    nodes, bands = line_dedup.line_hashes(lines).tolist(), line_dedup.band_keys(lines)
    alike = [
        (i, j)
        for i in range(len(lines))
        for j in range(i)
        if (bands[i] == bands[j]).any() and line_dedup.similarity(lines[i], lines[j]) >= line_dedup.SIMILARITY
    ]
    assert len(alike) > 100
    assert [(i, j) for i, j in alike if group.get(nodes[i], i) != group.get(nodes[j], j)] == []


def test_packing_is_a_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(docs, path, sequence=512), sequence=512).collect()
    ids, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += struct.unpack(f"<{p.length}I", p.ids)
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 512
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_language_model(docs, empty):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    held_out = F.col("doc_id") % 4 == 1
    counts = Counter(w for i, t in enumerate(TEXTS) if i % 4 != 1 for w in [*lattice_lm.words_in(t), b""])
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    for row in lattice_lm.score_documents(docs, held_out, path).collect():
        words = [*lattice_lm.words_in(TEXTS[row.doc_id]), b""]
        assert row.n_tokens == len(words)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 1) - total for w in words))
        assert row.score < 0
    assert lattice_lm.score_documents(empty, held_out, path).count() == 0


def test_lattice_sums_all_segmentations():
    lattice = lattice_lm.Lattice(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), {300: 5, 400: 9}, 3)

    def ways(text):
        if not text:
            return 1.0
        return sum(math.exp(lattice.scores[text[:i]]) * ways(text[i:]) for i in range(1, len(text) + 1) if text[:i] in lattice.scores)

    for word in ("the", "harbour", "a"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(ways("▁" + word))


def test_personal_data(docs, empty):
    # All data in this text is made up.
    text = "Mail a.b@c.example.org@d.example x@y, 10.0.0.255 or 10.0.0.256, 4111 1111 1111 1111, +1 (202) 555-0143; password=9f3b2c71ad0e4455"
    found = [(k, text[s:e]) for k, s, e in personal_data.rule_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    rows = docs.limit(1).withColumn("text", F.lit(text))
    assert [text[s.start : s.end] for s in personal_data.find_personal_data(rows).first().model] == ["password=9f3b2c71ad0e4455"]
    assert personal_data.find_personal_data(docs).where("size(rules) + size(model) > 0").count() == 0
    assert personal_data.find_personal_data(empty).count() == 0


def test_benchmark_questions_with_other_values(spark, docs, empty):
    question = "Then Anna has 12 apples and gives 5 of them to Tom before she walks 3 km home to Anna"
    asked = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    consistent = question.replace("Anna", "Mia").replace("12", "40")
    mixed = question.replace("Anna", "Mia", 1).replace("Tom", "Mia")
    texts = spark.createDataFrame([(1, "So: " + question), (2, "So. " + consistent + " x"), (3, "So. " + mixed), (4, None)], "doc_id long, text string")
    found = {(r.doc_id, r.changed) for r in decontamination.find_leaks(texts, asked).collect()}
    assert found == {(1, False), (2, True)}
    assert decontamination.find_leaks(docs, asked).count() == decontamination.find_leaks(empty, asked).count() == 0


def test_benchmark_questions_word_for_word(spark):
    long = "Then Anna has 12 apples and gives 5 of them to Tom before she walks 3 km home to Anna"
    asked = spark.createDataFrame([(1, long), (2, "What is 12 times 7?"), (3, "What do you call a young sheep?")], "item_id long, text string")
    texts = ["See: " + long.upper(), "Exercise 4\nWhat is 12 times 7?", "Exercise 4\nWhat do you call a young sheep?", "What is 12 times 8?"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(rows, asked).collect()}
    assert found == {(0, 1, False), (1, 2, False), (2, 3, False)}


def test_one_inconsistent_value_costs_its_own_windows(spark):
    question = (
        "Then Tom packs 12 red apples into a small box and carries it over the old bridge to the market where"
        " he sells 7 of them to a friendly baker and walks home along the river with Tom"
    )
    copy = question.replace("12", "30").replace("7", "9").replace("with Tom", "with Tim")
    asked = spark.createDataFrame([(1, question)], "item_id long, text string")
    rows = spark.createDataFrame([(1, "So. " + copy)], "doc_id long, text string")
    leak = decontamination.find_leaks(rows, asked).first()
    assert leak.changed and decontamination.LEAKED_TOKENS <= leak.leaked_tokens < leak.asked_tokens
    assert decontamination.misfits([(1, 5, 6), (4, 5, 6), (9, 5, 7), (12, 8, 8)]) == [9]


def test_urls(spark):
    rows = [
        (1, "http://a.example.NET/en/1"), (2, "https://b.net"), (3, "https://b.net/?q"), (4, "http://x.example.com/de/7"),
        (5, "https://www.site.org/en/5.html?ref=x#top"), (6, "https://site.org/en/6"), (7, None), (8, "no address"), (9, "http://q.org/fr/"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    blocked = spark.createDataFrame([("http://m.site.org/en/5/",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, blocked).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("b.net", "", None, "allow"),
        3: ("b.net", "/", "net/", "block"),
        4: ("x.example.com", "/de/7", "example.com/de/", "block"),
        5: ("www.site.org", "/en/5.html", None, "block"),
        6: ("site.org", "/en/6", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("q.org", "/fr/", "org/fr/", "allow"),
    }
    assert url_filter.judge_urls(pages.where("false"), blocked.where("false")).count() == 0


def test_preferences(spark):
    # Made-up chat turns.
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", "Bye"), ("assistant", "See you")]
    rows = [(1, turns, [*turns[:3], ("assistant", "No")]), (2, turns, turns), (3, None, turns)]
    kind = "array<struct<role:string,text:string>>"
    got = preferences.preference_pairs(spark.createDataFrame(rows, f"id long, chosen {kind}, rejected {kind}"), "id")
    found = {r.id: r for r in got.collect()}
    assert found[1].prompt.endswith("<|user|>\nBye<|end|>\n") and found[1].prompt_turns == 3
    assert (found[1].chosen, found[1].rejected) == ("<|assistant|>\nSee you<|end|>\n", "<|assistant|>\nNo<|end|>\n")
    assert [tuple(m) for m in found[1].chosen_mask] == [(14, False), (15, True)]
    assert [found[i].usable for i in (1, 2, 3)] == [True, False, False]


def _prior_weight(groups):
    """Of (good, n, prior) per group: how many documents the priors weigh as much as."""
    total = sum(n for _, n, _ in groups)
    spread = [p * (1 - p) for _, _, p in groups]
    scatter = sum(n * (good / n - p) ** 2 for good, n, p in groups)
    between = max((scatter - sum(spread)) / total, 1e-6)
    return max(sum(s * n for s, (_, n, _) in zip(spread, groups, strict=True)) / total / between - 1, 1.0)


def test_sites_learn_from_labels(spark, empty):
    # Made-up prose and spam on made-up hosts: two large ones, many of one page, and no page at all.
    good = [(i, PROSE * (2 + i % 3) + str(i)) for i in range(40)]
    bad = [(100 + i, "BUY!! NOW!! *** $$$ " * (5 + i % 7)) for i in range(40)]
    docs = spark.createDataFrame([*good, *bad, (999, None), (998, "x" * 90_000), good[0]], "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0 and doc_id < 900").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    urls = {i: f"https://{'Good' if i < 30 else f'small{i}'}.example/{'ab'[i % 2]}/{i}?q" for i in range(40)}
    urls |= {100 + i: f"http://{'bad' if i < 30 else f'small{i}'}.example{'/c' if i % 3 else ''}#top" for i in range(35)}
    pages = spark.createDataFrame([*urls.items(), (5, "https://zzz.example/"), (6, None), (7, "no address"), (None, "http://x/")], "doc_id long, url string")
    judged = site_quality.judge_sites(docs.withColumn("site", F.lit("clash")), labels, pages).collect()
    assert len(judged) == 83 and all(r.quality is not None for r in judged)
    assert {r.doc_id for r in judged if r.doc_id < 900 and r.kept != (r.doc_id < 100)} == set()

    places = {}
    for doc, url in urls.items():
        host, _, path = re.split(r"[?#]", url.split("://")[1])[0].partition("/")
        places[doc] = host.lower(), path.split("/")[0]
    evidence = [(r.doc_id, r.evidence) for r in judged]
    overall = sum(p for _, p in evidence) / len(evidence)
    sums = {}
    for doc, p in evidence:
        if doc in places:
            for group in (places[doc][0], places[doc]):
                before = sums.get(group, (0, 0))
                sums[group] = before[0] + p, before[1] + 1
    site_weight = _prior_weight([(*s, overall) for g, s in sums.items() if isinstance(g, str)])

    def shrunk(good, n, prior, weight):
        return (good + weight * prior) / (n + weight)

    priors = {g: shrunk(*s, overall, site_weight) for g, s in sums.items() if isinstance(g, str)}
    weight = _prior_weight([(*s, priors[g[0]]) for g, s in sums.items() if isinstance(g, tuple)])
    for row in judged:
        site = section = overall
        if row.doc_id in places:
            (good, n), (part, m) = sums[places[row.doc_id][0]], sums[places[row.doc_id]]
            site = shrunk(good - row.evidence, n - 1, overall, site_weight)
            section = shrunk(part - row.evidence, m - 1, site, weight)
        assert (row.site_rate, row.section_rate) == (pytest.approx(site, abs=1e-9), pytest.approx(section, abs=1e-9))
    assert site_quality.judge_sites(empty, labels, pages).count() == 0


def test_spans_go_by_kind_then_start(spark, tmp_path):
    # Made-up secrets and numbers.
    text = 'password=9f3b2c71ad0e4455 and a@b.example\nnumber 4929-3813-3266-4295-11 then\ntoken = "8c1fd2e97b604a35ac11"'
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.spans for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    kinds = ["email", "ip", "card", "phone"]
    spans = [span.split(":") for span in found[1].split(",")]
    rules, others = [s for s in spans if s[0] in kinds], [s for s in spans if s[0] not in kinds]
    assert spans == sorted(rules, key=lambda s: (kinds.index(s[0]), int(s[1]))) + sorted(others, key=lambda s: (s[0], int(s[1])))
    assert len(others) >= 2 and found[2] == ""
