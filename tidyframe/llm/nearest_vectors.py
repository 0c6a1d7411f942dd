"""Nearest neighbours by largest inner product, through binary codes in several indexes.

Every vector gets a code: the signs of its coordinates under rotations that are learned so
that signs lose little. A code is cut into bytes, and each byte has an index from its
values to the vectors that hold them. Codes that differ in few bits agree almost in some
byte, so looking up nearby values of a few bytes finds every code within a radius. Those
found are then compared by their real vectors.

The vectors are dealt into blocks. Each block is indexed by the task that searches it, and
all queries visit every block; only the nearest of each block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors from which the rotations are learned, about.
SAMPLE = 10_000
#: Bytes of a code, each with an index of its own.
TABLES = 32
BITS = 8 * TABLES
#: Codes that a query has compared by their vectors in each block; those equally far all count.
ENOUGH = 160
#: Vectors of a block at most, about, and the number of blocks at least.
BLOCK, BLOCKS = 200_000, 8

_ONES = np.bitwise_count(np.arange(256, dtype="uint8"))
#: The bytes with so many ones: a value's neighbours at that distance are its XOR with these.
_FLIPS = [np.flatnonzero(_ONES == r) for r in range(9)]


class Codes:
    """Learned binary codes that are alike where inner products are large."""

    def __init__(self, sample: np.ndarray, longest: float):
        """Learns from the rows of ``sample``; no vector is longer than ``longest``."""
        self.longest = longest
        spread = self._lengthened(sample)
        self.mean = spread.mean(0)
        centred = spread - self.mean
        _, axes = np.linalg.eigh(centred.T @ centred)
        axes = axes[:, ::-1][:, :BITS]
        rotations, random = [], np.random.default_rng(1)
        while sum(r.shape[1] for r in rotations) < BITS:
            rotations.append(axes @ self._rotation(centred @ axes, random))
        self.directions = np.concatenate(rotations, 1)[:, :BITS]

    def _lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with a coordinate more that makes all equally long: the nearest then have the largest product."""
        vectors = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1)))
        return np.column_stack([vectors, rest])

    @staticmethod
    def _rotation(points: np.ndarray, random: np.random.Generator, steps: int = 25) -> np.ndarray:
        """Alternately takes the signs of the rotated points and the rotation that comes closest to these."""
        rotation = np.linalg.qr(random.normal(size=(points.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(points.T @ np.where(points @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        return rotation

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((self._lengthened(vectors) - self.mean) @ self.directions >= 0, axis=1)

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """As for vectors, but the length of a query doesn't matter."""
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return np.packbits((np.column_stack([directions, np.zeros(len(queries))]) - self.mean) @ self.directions >= 0, axis=1)


class CodeIndex:
    """For each byte of the codes, the rows that hold each of its values."""

    def __init__(self, codes: np.ndarray):
        self.words = np.ascontiguousarray(codes).view("uint64")
        self.rows = np.argsort(codes, axis=0, kind="stable").T.astype("int32").ravel()
        slots = codes.astype("int64") + 256 * np.arange(TABLES)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(slots.ravel(), minlength=256 * TABLES))])

    def near(self, code: np.ndarray, enough: int = ENOUGH) -> np.ndarray:
        """All rows whose codes lie within the smallest radius that holds ``enough`` of them.

        If ``r`` bits may differ in each of the first tables and ``r - 1`` in the others, no
        code is missed that differs in fewer bits than these sum up to, and one for each table.
        """
        seen = np.zeros(len(self.words), "bool")
        found, distances = np.empty(0, "int64"), np.empty(0, "int64")
        radius = BITS
        for flipped, flips in enumerate(_FLIPS):
            tables = np.arange(min(TABLES, radius - TABLES * flipped + 1))
            if not len(tables):
                break
            slots = ((code[tables].astype("int64")[:, None] ^ flips) + 256 * tables[:, None]).ravel()
            starts, sizes = self.starts[slots], self.starts[slots + 1] - self.starts[slots]
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            before = seen.copy()
            seen[self.rows[places]] = True
            fresh = np.flatnonzero(seen ^ before)
            found = np.concatenate([found, fresh])
            apart = np.bitwise_count(self.words[fresh] ^ code.view("uint64")).sum(1, dtype="int64")
            distances = np.concatenate([distances, apart])
            if len(found) >= enough:
                radius = int(np.partition(distances, enough - 1)[enough - 1])
        return found[distances <= radius]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, asked: Column, count: int, key: str = "vec_id", vector: str = "embedding", enough: int = ENOUGH
) -> DataFrame:
    """The ``count`` rows nearest to each row for which ``asked`` holds: ``query_id``, ``rank``, the key and ``score``.

    Nearness is the inner product in double precision; among equals the smaller key comes
    first. A row is no neighbour of rows with its own key. Equal rows count once. With fewer
    others than ``count``, all are returned.

    No part take rows without a key and vectors that are NULL, zero, hold NULL or a value
    that isn't finite, or have another length than most. The search is approximate: more
    codes compared (``enough``) find more of the true neighbours.
    """
    columns = [F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"), asked.alias("asked")]
    rows = vectors.select(*columns).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    result = f"query_id bigint, {key} bigint, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, " + result.partition(", ")[2])

    rows = rows.where(F.size("vector") == most["size"])
    # About as many rows as wanted, chosen by hash; the limit only matters if one key repeats without end.
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(most["n"])) < SAMPLE).limit(2 * SAMPLE).select("vector").toPandas()
    sample = chosen if len(chosen) else rows.limit(1).select("vector").toPandas()
    codes = Codes(np.stack(sample["vector"]).astype("float64"), most["longest"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of each block, its vectors come first and then the queries."""
        block, held, index = None, [], None
        for batch in batches:
            for number, part in batch.groupby("block", sort=True):
                if number != block:
                    block, held, index = number, [], None
                held.append(part[~part["query"]])
                queries = part[part["query"]]
                if not len(queries):
                    continue
                if index is None:
                    stored = pd.concat(held)
                    if not len(stored):
                        continue
                    ids, points = stored["id"].to_numpy(), np.stack(stored["vector"]).astype("float64")
                    index = CodeIndex(codes.of_vectors(points))
                asking = np.stack(queries["vector"]).astype("float64")
                found = []
                for query, wanted, code in zip(queries["id"], asking, codes.of_queries(asking), strict=True):
                    near = index.near(code, enough)
                    near = near[ids[near] != query]
                    # A sum for each row: a matrix product may round equal vectors differently.
                    scores = (points[near] * wanted).sum(1)
                    best = np.lexsort([ids[near], -scores])[:count]
                    found.append((np.full(len(best), query), ids[near][best], scores[best]))
                yield pd.DataFrame(dict(zip(("query_id", key, "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    blocks = max(BLOCKS, -(-most["n"] // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    members = rows.select(block.alias("block"), F.lit(False).alias("query"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = rows.where("asked").select(every.alias("block"), F.lit(True).alias("query"), "id", "vector")
    near = (
        members.union(queries)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "query")
        .mapInPandas(search, result)
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", key, "score")
