"""Finding documents that share most of their word n-grams, and grouping them.

The shingles of a document are dealt into groups by hash. The number in each group makes
the document a point; two documents share at most the summed coordinate minima of their
points. Points are kept in an R-tree, whose boxes bound whole leaves the same way, and
only pairs that pass are compared exactly.

One tree over a corpus would have to open most leaves for each search, so documents are
first brought together by parts of their shingles: documents alike enough must agree in
all shingles of at least one part. Every such bucket has a tree of its own. Copies are no
problem of pairs: documents with equal shingles are one node, and most others are linked
to the document most like them before trees are searched for links between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.buckets import TILE, by_tile, mixed_tiles, whole_tiles
from tidyframe.llm.common import Memo, hash_bits, in_bits, stored
from tidyframe.operators.components import components

#: Words of a shingle, where the caller names no other number.
SHINGLE = 4
#: Documents are alike if they share so many percent of their shingles; also a default.
PERCENT = 85
#: Coordinates of a point, and points of a leaf.
DIMENSIONS, LEAF = 256, 64
FILTER_BITS = 26


class WordHashes(Memo):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        value = self[word] = xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, known: WordHashes, length: int = SHINGLE) -> np.ndarray:
    """The different shingles of a text as sorted 64-bit hashes.

    Words stand between ASCII white space, A-Z lower-cased. Fewer words than a shingle
    has are one together; no word, no shingle.
    """
    known.make_room()
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(known.__getitem__, words), "uint64", len(words))
    size = min(length, len(codes))
    if not size:
        return codes
    total = np.full(len(codes) - size + 1, size, "uint64")
    for k in range(size):
        total = _mixed(total + codes[k : k + len(total)])
    return np.unique(total)


def most_different(sizes: int, percent: int = PERCENT) -> int:
    """How many shingles alike documents don't share, given the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def size_classes(n: int, percent: int = PERCENT) -> list[int]:
    """Largest sizes of the classes in which a document of ``n`` shingles meets alike ones.

    Classes grow by half. A document also takes part in the next class if one of that
    class can be like it.
    """
    top = 6
    while top < n:
        top += top // 2
    return [top] + [top + top // 2] * ((top + 1) * percent <= 100 * n)


def bucket_keys(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which any document alike to this one has at least one, too.

    In each class there are more parts than alike documents can differ in. Should too many
    parts be empty to promise a common one, the smallest shingles are keys themselves: two
    documents alike share one of these.
    """
    keys, n = [], len(found)
    for top in size_classes(n, percent):
        parts = most_different(2 * top, percent) * 11 // 10 + 1
        part = _mixed(found + np.uint64(top)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
        sums = np.add.reduceat(_mixed(found[order]), starts)
        keys.append(_mixed(sums + _mixed(part[order][starts] + np.uint64(top << 32))))
        if len(starts) <= most_different(n + min(top, 100 * n // percent), percent):
            prefix = n - -(-percent * n // 100) + 1
            keys.append(_mixed(found[:prefix] ^ np.uint64(top)))
    return np.unique(np.concatenate(keys))


def _packed(found: np.ndarray) -> bytes:
    """The upper six bytes of each hash: two different ones agree in them once in 10^14 times."""
    return found.astype("<u8").view("u1").reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    hashes = np.zeros((len(packed) // 6, 8), "u1")
    hashes[:, 2:] = np.frombuffer(packed, "u1").reshape(-1, 6)
    return hashes.view("<u8").ravel()


def _node(found: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(found.tobytes())).view("int64"))


def _fingerprints(texts: pd.Series) -> np.ndarray:
    """A hash of each text as it stands, far cheaper than that of its shingles."""
    from xxhash import xxh3_64_intdigest

    found = [xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass")) for text in texts]
    return np.array(found, "uint64").view("int64")


class CountTree:
    """An R-tree over points of counts, packed by splitting the widest coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        order, todo, leaves = [], [np.arange(len(points))], []
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(sum(map(len, order)) if not leaves else leaves[-1] + len(order[-1]))
                order.append(rows)
            else:
                spread = points[rows].max(0).astype("int32") - points[rows].min(0)
                rows = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
                todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.rows = np.concatenate(order)
        self.points, self.sizes = points[self.rows], sizes[self.rows]
        self.starts = np.array(leaves)
        self.ends = np.append(self.starts[1:], len(points))
        self.corners = np.maximum.reduceat(self.points, self.starts)
        self.least = np.minimum.reduceat(self.sizes, self.starts)

    def search(self, point: np.ndarray, size: int, percent: int = PERCENT) -> np.ndarray:
        """Rows that may share enough shingles with a document of that point and size."""

        def may(points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            shared = np.minimum(points, point).sum(1, dtype="int64")
            return (100 + percent) * shared >= percent * (sizes + size)

        opened = np.flatnonzero(may(self.corners, self.least))
        if not len(opened):
            return opened
        inside = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in opened])
        return self.rows[inside[may(self.points[inside], self.sizes[inside])]]


def _search_buckets(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Pairs of different groups that may be alike, from rows sorted by ``key``, ``tile`` and ``other``."""

    def pairs(labels: np.ndarray, nodes: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
        if (labels == labels[0]).all():
            return
        if len(nodes) <= LEAF:  # a tree of one leaf
            shared = np.minimum(points[:, None], points).sum(2, dtype="int64")
            near = (100 + percent) * shared >= percent * (sizes[:, None] + sizes)
            near &= (labels[:, None] != labels) & (nodes[:, None] > nodes)
            yield from ((nodes[i], nodes[j]) for i, j in np.argwhere(near))
            return
        tree = CountTree(points, sizes)
        for i in range(len(nodes)):
            near = tree.search(points[i], sizes[i], percent)
            near = near[(labels[near] != labels[i]) & (nodes[near] < nodes[i])]
            yield from ((nodes[i], other) for other in nodes[near].tolist())

    def searched(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        points = np.frombuffer(b"".join(rows["point"]), "<u4").reshape(len(rows), DIMENSIONS)
        columns = rows["component"].to_numpy(), rows["node"].to_numpy(), points, rows["n"].to_numpy()
        ends = [*starts[1:], len(rows)]
        found = {pair for start, end in zip(starts, ends, strict=True) for pair in pairs(*[c[start:end] for c in columns])}
        return pd.DataFrame(list(found), columns=["a", "b"])

    for rows, starts in whole_tiles(batches):
        yield searched(rows, starts)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose documents are alike, by their whole sets of shingles.

    The set of each ``b`` goes ahead of those of its ``a``, and a task compares them as they
    pass: every set moves once for each pair that needs it, and none is repeated for its
    partners. A ``b`` with very many partners meets them in several parts.
    """
    pairs = stored(pairs, "document-pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("a"), F.col("parts"))
    partners = pairs.join(parts, "b").select("b", part.alias("part"), F.lit(1).alias("place"), F.col("a").alias("node"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    ahead = parts.select("b", every.alias("part"), F.lit(0).alias("place"), F.col("b").alias("node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = np.empty(0, "uint64")
        for batch in batches:
            found = []
            for b, place, a, packed in zip(batch["b"], batch["place"], batch["node"], batch["shingles"], strict=True):
                own = _unpacked(packed)
                if place == 0:
                    current = own
                    continue
                # Both are sorted: one search finds what they share.
                at = np.minimum(np.searchsorted(current, own), len(current) - 1)
                shared = int((current[at] == own).sum())
                if 100 * shared >= percent * (len(own) + len(current) - shared):
                    found.append((a, b))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    together = partners.union(ahead).join(sets.select("node", "shingles"), "node")
    together = together.repartition("b", "part").sortWithinPartitions("b", "part", "place")
    return together.select("b", "place", "node", "shingles").mapInPandas(compare, "a bigint, b bigint")


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Per document, how many shingles it has and the smallest key it is linked with.

    Documents are linked if they share ``percent`` of their shingles of ``length`` words.
    Links are followed through other documents. A document without words is linked with
    nothing but itself; so is one without a key, of which there may be several.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            sets = [shingles(text, known, length) for text in batch["text"]]
            out = {"doc": batch["doc"], "n": list(map(len, sets)), "node": list(map(_node, sets))}
            yield pd.DataFrame(out | {"fingerprint": _fingerprints(batch["text"])}).astype({"doc": "Int64"})

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            nodes, found = [], []
            for text in batch["text"]:
                # A set too small to be like one with a shingle more is like equal sets only.
                if 100 * len(own := shingles(text, known, length)) >= percent * (len(own) + 1):
                    found.append(bucket_keys(own, percent))
                    nodes.append(np.full(len(found[-1]), _node(own)))
            if found:
                yield pd.DataFrame({"key": np.concatenate(found).view("int64"), "node": np.concatenate(nodes)})

    identified = stored(rows.mapInPandas(identify, "doc bigint, n bigint, node bigint, fingerprint bigint"), "document-nodes")
    in_bucket = Window.partitionBy("key")
    buckets = stored(
        rows.select("text")
        .mapInPandas(keys, "key bigint, node bigint")
        .withColumn("least", F.min("node").over(in_bucket))
        .withColumn("most", F.max("node").over(in_bucket))
        .withColumn("size", F.count("*").over(in_bucket))
        .where("least < most")
        .select("key", "node", "size")
        .distinct(),
        "document-buckets",
    )
    # Of each set in a bucket, one text is read again.
    in_buckets = buckets.select("node").distinct()
    texts = identified.groupBy("node").agg(F.min("fingerprint").alias("fingerprint")).join(in_buckets, "node", "left_semi")
    wanted = hash_bits(texts, "fingerprint", FILTER_BITS)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = WordHashes(), set()
        for batch in batches:
            out = []
            for text in batch["text"][in_bits(wanted, _fingerprints(batch["text"]))]:
                own = shingles(text, known, length)
                node = _node(own)
                if node not in seen:
                    seen.add(node)
                    point = np.bincount((_mixed(own) >> np.uint64(56)).astype("int64"), minlength=DIMENSIONS)
                    out.append((node, len(own), point.astype("<u4").tobytes(), _packed(own)))
            yield pd.DataFrame(out, columns=["node", "n", "point", "shingles"])

    # Kept by node, so that later joins on it don't move the sets again. What a lost executor
    # held is described once more from its texts.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    described = rows.select("text").mapInPandas(describe, "node bigint, n bigint, point binary, shingles binary")
    sets = described.repartition(spread, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)

    # First, each document and the one that shares most with others in its buckets.
    company = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    buckets = buckets.select("key", "node")
    ranked = buckets.join(company, "node")
    centres = ranked.groupBy("key").agg(F.max(F.struct("company", "node")).alias("centre"))
    nearest = buckets.join(centres, "key").groupBy("node").agg(F.max("centre").alias("centre"))
    stars = nearest.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).where("a <> b")
    links = stored(_linked(stars, sets, percent), "document-links")

    # Then the trees of buckets that still hold several groups; large ones in tiles.
    groups = components(links)
    near = (
        by_tile(mixed_tiles(buckets, groups).join(sets.select("node", "n", "point"), "node"))
        .mapInPandas(lambda batches: _search_buckets(batches, percent), "a bigint, b bigint")
        .distinct()
    )
    grouped = components(links.union(_linked(near, sets, percent)))
    sets.unpersist()

    classes = identified.where("n > 0").join(grouped, "node", "left").withColumn("class", F.coalesce("component", "node"))
    smallest = classes.groupBy("class").agg(F.min("doc").alias("component_id"))
    found = classes.select("doc", "n", "class").join(smallest, "class")
    alone = identified.where("n = 0").withColumn("component_id", F.col("doc"))
    return found.select("doc", "n", "component_id").union(alone.select("doc", "n", "component_id")).select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), "component_id"
    )
