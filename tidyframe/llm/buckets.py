"""Searching buckets of candidates that still hold several groups.

Large buckets are dealt into tiles, and each two tiles meet in one task, so that no task
grows with a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket that one task compares with as many others.
TILE = 2_000


def mixed_tiles(buckets: DataFrame, groups: DataFrame, least: int = 2) -> DataFrame:
    """Members of the ``buckets`` (``key``, ``node``) that hold several ``groups`` (``node``, ``component``).

    A member comes once for each tile it meets. Buckets of fewer than ``least`` members are left out.
    """
    labelled = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Nodes that share several buckets meet as often: of buckets with equal members, one is searched.
    members = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members{k}") for k in range(2)]
    mixed = (
        labelled.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), *members)
        .where((F.col("low") < F.col("high")) & (F.col("size") >= least))
        .groupBy("size", "members0", "members1")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / TILE).alias("tiles"))
    )
    own_tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    return (
        labelled.join(mixed, "key")
        .withColumn("own", own_tile)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("key", F.least("own", "with").alias("tile"), F.greatest("own", "with").alias("other"), "node", "component")
    )


def by_tile(members: DataFrame) -> DataFrame:
    """``members`` moved so that those of two tiles that meet follow each other in one task."""
    return members.repartition("key", "tile", "other").sortWithinPartitions("key", "tile", "other")


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows sorted by ``key``, ``tile`` and ``other``, cut only between these, and where each begins."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(rows):
            continue
        ids = rows[["key", "tile", "other"]].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero((ids[1:] != ids[:-1]).any(1)) + 1])
        if len(starts) > 1:
            yield rows.iloc[: starts[-1]], starts[:-1]
        rest = rows.iloc[starts[-1] :]
    if rest is not None and len(rest):
        yield rest, np.array([0])
