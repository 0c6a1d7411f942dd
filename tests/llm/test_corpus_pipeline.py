"""Which documents the corpus pipeline passes on from step to step."""

import random

import corpus_pipeline

WORDS = [f"w{i}" for i in range(360)]


def test_near_copies_with_a_longer_end_go(spark):
    rows = [(1, " ".join(WORDS[:300])), (2, " ".join(WORDS)), (3, "Another text.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_documents_without_id_stay_and_repeated_rows_go(spark, tmp_path):
    leak = "How many apples does a farmer have left after selling seven of the twelve that grew on one tree?"
    rows = [(None, "One text."), (None, "Other text."), (5, "Same."), (5, "Same."), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(["One text.", "Other text.", "Same.", leak])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == ["One text.", "Other text.", "Same."]


def test_whole_run_with_clashing_columns_and_repeated_rows(spark, tmp_path):
    # Made-up prose; further columns are named like those that the stages use inside.
    def prose(n):
        chosen = random.Random(n)
        words = ["".join(chosen.choices("aeioulnrst", k=chosen.randint(3, 8))) for _ in range(120)]
        return " ".join(" ".join(["The", *words[i : i + 10]]) + "." for i in range(0, 120, 10))

    leak = "How many apples does a farmer have left after selling seven of the twelve that grew on one tree?"
    texts = [(1, prose(1)), (2, prose(2)), (2, prose(2)), (3, prose(1)), (4, prose(4) + "\n" + leak), (None, prose(5)), (6, None), (7, "")]
    clashing = "_text string, value int, listed int, row string, identity int, node int, key int, component_id long"
    rows = [(*row, "mine", 1, 2, "r", 3, 4, 5, 6) for row in texts]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {clashing}")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(row)[2:] for row in kept.collect()} == {rows[0][2:]}
    assert sorted(str(row.doc_id) for row in kept.collect() if row.text) == ["1", "2", "None"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {"1", "2", "None"} <= {str(row.doc_id) for row in packed} and not {3, 4} & {row.doc_id for row in packed}
