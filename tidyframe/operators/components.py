"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").union(least.select("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (``a``, ``b``), the smallest node it is connected with.

    Alternates two steps that hang nodes ever closer below the smallest of their
    component, until every one hangs right below it. Each step only moves links between
    machines; none sees a whole component. A few steps do: their number grows with the
    logarithm of a component's size. Nodes are of any type that can be ordered. Links with
    NULL and links of a node to itself are ignored.
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(ordered.distinct(), "components")
    before = state(current)
    while before[0]:
        current = stored(_small_star(_large_star(current).distinct()).distinct(), "components")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
