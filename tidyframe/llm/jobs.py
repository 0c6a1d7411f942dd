"""The corpus operators over a folder of tables (``documents``, ``pages``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm import (
    decontamination,
    lattice_lm,
    line_dedup,
    nearest_vectors,
    ngram_join,
    packing,
    periodic_runs,
    phrases,
    quality_rules,
    site_quality,
)
from tidyframe.llm import personal_data as personal_data_of


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality counts and whether the line rules keep it."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", quality_rules.judged(F.col("text")).alias("judged")).select(
        "doc_id",
        *[
            F.col(f"judged.{c}")
            for c in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
                "kept",
                "n_removed_lines",
            )
        ],
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document, its place in the training sequences and a checksum of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packed(_table(spark, folder, "documents"), tokenizer)


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests)


def score_texts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, how probable its text is under models of six sevenths of the documents.

    ``vocabulary`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = lattice_lm.score_documents(_table(spark, folder, "documents"), held_out, path)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it stands or with other values."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of shingles and the first document it is linked with."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document that loses lines, the numbers of the lines that repeat others."""
    lines = line_dedup.repeated_lines(_table(spark, folder, "documents"))
    return lines.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))


def judge_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality by its text and by the site and section of the page that shows it.

    The number in a page's path is that of its document.
    """
    number = F.expr("try_cast(regexp_extract(url, '/[a-z]+/([0-9]+)', 1) as bigint)")
    pages = _table(spark, folder, "pages").select(number.alias("doc_id"), "url")
    return site_quality.judge_sites(_table(spark, folder, "documents"), _table(spark, folder, "labels"), pages)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data the rules find, their digest, and all spans."""
    found = personal_data_of.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # The model finds spans in text order; here they go by kind, then start.
    return found.withColumn("all", F.concat("rules", F.array_sort("model"))).select(
        "doc_id",
        *map(number, personal_data_of.RULES),
        F.sha2(joined("rules").cast("binary"), 256).alias("base_sha256"),
        joined("all").alias("spans"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, its longest run, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.find_runs(docs)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The longest run; among equals the first, then the one with the smallest period.
    best = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    )["run"]
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}") for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2000 phrases whose words most prefer each other's company."""
    return phrases.frequent_phrases(_table(spark, folder, "documents"), count=2000)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)
