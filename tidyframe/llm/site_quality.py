"""Document quality from the text and from what else its site publishes.

A classifier of the text gives each document's evidence. Sites (hosts), and sections within
them (the first part of the path), get posterior rates of good documents: the mean over their
documents, shrunk towards the level above by as much as sites of that size scatter. A site
with few documents is judged like any other one, a large one by itself. A document's own
evidence is left out of these rates, and then adds up with that of its section in log odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import bind, stored, words_of

#: Labelled documents that the classifier learns from at most, taken by a hash of their key.
TRAINING_ROWS = 20_000
FEATURES = ("size", "distinct", "symbols", "capitals", "calls", "stops", "word_length", "digits")


def text_features(text: Column) -> Column:
    """Numbers that tell prose from lists, spam and repetition; a NULL text is empty."""
    body = F.coalesce(text, F.lit(""))
    chars = F.length(body) + 1

    def share(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)) / chars

    return bind(
        words_of(text),
        lambda words: F.struct(
            F.log1p(F.size(words)).alias("size"),
            (F.size(F.array_distinct(words)) / F.sqrt(F.size(words) + F.lit(1.0))).alias("distinct"),
            share(r"[#*$%&|<>]").alias("symbols"),
            share(r"\p{Lu}").alias("capitals"),
            share("!").alias("calls"),
            share(r"[.?,;]").alias("stops"),
            (chars / (F.size(words) + 1)).alias("word_length"),
            share("[0-9]").alias("digits"),
        ),
    )


def _evidence(features: DataFrame, labels: DataFrame, training_rows: int) -> DataFrame:
    """``features`` with ``p``, the classifier's probability; 0.5 if it has not seen both classes."""
    known = features.join(labels.where("label in (0, 1)").dropDuplicates(["key"]), "key")
    training = known.orderBy(F.xxhash64("key"), "key").limit(training_rows).select("label", *FEATURES)
    training = stored(training.withColumn("label", F.col("label").cast("double")), "quality-training")
    if training.select("label").distinct().count() < 2:
        return features.withColumn("p", F.lit(0.5))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=1e-4, maxIter=50),
        ]
    ).fit(training)
    return model.transform(features).withColumn("p", vector_to_array("probability")[1])


def _prior_weight(groups: DataFrame, prior: Column) -> float:
    """How many documents the ``prior`` of the ``groups`` (``good``, ``n``) weighs as much as.

    As many as the scatter between groups, beyond what chance gives groups of their size, asks for.
    """
    groups = groups.withColumn("prior", prior)
    spread = F.col("prior") * (1 - F.col("prior"))
    chance, scatter = F.sum(spread), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2))
    between = F.greatest((scatter - chance) / F.sum("n"), F.lit(1e-6))
    weight = groups.agg(F.greatest(F.sum(spread * F.col("n")) / F.sum("n") / between - 1, F.lit(1.0)).alias("k")).first()["k"]
    return float(weight or 1.0)


def _shrunk(good: Column, n: Column, prior: Column, weight: float) -> Column:
    return (good + weight * prior) / (n + weight)


def _log_odds(p: Column) -> Column:
    bounded = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def judge_sites(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    url: str = "url",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Per document: the classifier's ``evidence``, the rates of its site and section, ``quality`` and ``kept``.

    ``labels`` has 1 for good and 0 for bad documents, ``pages`` the addresses of documents;
    of several, the first in order counts. Documents without an address, or whose site has no
    other document, are judged by their own evidence, as the rates are then that of all
    documents. Repeated rows are judged each.
    """
    features = docs.select(F.col(f"`{key}`").alias("key"), text_features(F.col(f"`{text}`")).alias("f"))
    features = stored(features.select("key", "f.*"), "quality-features")
    labelled = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").alias("label"))
    evidence = _evidence(features, labelled, training_rows).select("key", "p")

    parts = F.regexp_extract(F.lower("url"), "^[^:]*://([^/?#]+)", 1), F.regexp_extract("url", "^[^:]*://[^/?#]+/([^/?#]*)", 1)
    addresses = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url")).groupBy("key").agg(F.min("url").alias("url"))
    addresses = addresses.select("key", parts[0].alias("site"), parts[1].alias("section")).where("site <> ''")
    judged = stored(evidence.join(addresses, "key", "left"), "quality-evidence")

    # The few sites and sections are stored: with their size known, Spark sends them to the documents.
    overall = judged.agg(F.avg("p")).first()[0]
    overall = F.lit(0.5 if overall is None else overall)
    sections = judged.where("site is not null").groupBy("site", "section").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    sections = stored(sections.join(sites, "site"), "quality-sections")
    site_weight = _prior_weight(sites.select(F.col("site_good").alias("good"), F.col("site_n").alias("n")), overall)
    section_weight = _prior_weight(sections, _shrunk(F.col("site_good"), F.col("site_n"), overall, site_weight))

    # Each without the document itself.
    site_rate = _shrunk(F.col("site_good") - F.col("p"), F.col("site_n") - 1, overall, site_weight)
    section_rate = _shrunk(F.col("good") - F.col("p"), F.col("n") - 1, F.col("site_rate"), section_weight)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("section_rate")) - _log_odds(overall)
    return (
        judged.join(sections, ["site", "section"], "left")
        .withColumn("site_rate", F.coalesce(site_rate, overall))
        .withColumn("section_rate", F.coalesce(section_rate, overall))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(
            F.col("key").alias(key),
            F.col("p").alias("evidence"),
            "site_rate",
            "section_rate",
            "quality",
            (F.col("quality") >= 0.5).alias("kept"),
        )
    )
