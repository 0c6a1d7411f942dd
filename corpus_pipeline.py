"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before kept, and the folder of tables, and returns a DataFrame; all but the last return
documents with the columns they came with. ``run`` stores every step's result as Parquet
and reads it again, so that a failure costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm import decontamination, jobs, line_dedup, ngram_join, quality_rules
from tidyframe.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that break a rule, and documents that lose too much by it."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that stand much alike in an earlier document."""
    return line_dedup.drop_repeated_lines(docs)


def _without(docs: DataFrame, value: Column, listed: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``value`` the one column of ``listed`` holds.

    The list is stored first. Spark then knows its size, and sends a short one to the
    documents instead of moving all their texts.
    """
    listed = stored(listed.toDF("listed").distinct(), "dropped")
    rows = docs.select(F.struct("*").alias("row"), value.alias("value"))
    return rows.join(listed, F.col("value") == F.col("listed"), "left_anti").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps, of documents that share most of their shingles, the one with the smallest id.

    Of rows with equal id and text, one stays. Documents without an id all stay.
    """
    alike = ngram_join.similar_documents(docs, length=5, percent=80)
    later = alike.groupBy("doc_id").agg(F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first")).where("not first")
    kept = _without(docs, F.col("doc_id").cast("long"), later.select("doc_id"))

    identity = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    repeated = kept.groupBy(identity.alias("identity")).count().where("count > 1 and identity is not null").select("identity")
    repeated = stored(repeated, "repeated")
    copies = kept.select(F.struct("*").alias("row"), identity.alias("identity")).join(repeated, "identity", "left_semi")
    return _without(kept, identity, repeated).union(copies.dropDuplicates(["identity"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a question of the benchmark."""
    # By text, as a document may have no id.
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    leaks = decontamination.find_leaks(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="text_hash")
    return _without(docs, F.xxhash64("text"), leaks.select("text_hash"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
