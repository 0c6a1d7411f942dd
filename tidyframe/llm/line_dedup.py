"""Removing lines that stand, much alike, elsewhere in the corpus.

Lines are compared by the character shingles they share. MinHash signatures, cut into
bands, bring likely pairs together; their exact Jaccard similarity decides; union-find
joins pairs to groups, of which the first line stays. Most near copies are found by two
comparisons a line; bands that then still hold several groups are searched completely. A line is identified by a hash of
its content, so equal lines are one node however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.buckets import by_tile, mixed_tiles, whole_tiles
from tidyframe.llm.common import bind, hash_bits, in_bits, stored
from tidyframe.operators.components import components

#: Characters of a shingle, and the share of shingles that alike lines have in common.
SHINGLE, SIMILARITY = 8, 0.8
#: Two lines at the least similarity meet in one of the bands in 98.6 of 100 cases.
BANDS, ROWS = 6, 3
FILTER_BITS = 26
_PAD = "\0" * (SHINGLE - 1)


def normal_line(line: str) -> str:
    """What of a line is compared: letter case and surrounding white space don't count."""
    return line.strip().lower()


def line_hashes(lines: list[str]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest

    found = [xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines]
    return np.array(found, "uint64").view("int64")


def band_keys(lines: list[str]) -> np.ndarray:
    """For each line, one hash a band of its signature; lines are not empty."""
    codes = np.frombuffer((_PAD.join(lines) + _PAD + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, lines), "int64", len(lines))
    starts = np.concatenate([[0], np.cumsum(sizes + len(_PAD))[:-1]])
    ends = starts + np.maximum(sizes - SHINGLE, 0) + 1
    shingles, width = codes * np.uint32(0x9E3779B1), 1
    while width < SHINGLE:  # hashes of one, two, four, eight characters
        shingles = shingles[:-width] * np.uint32(0x85EBCA6B) + shingles[width:]
        shingles ^= shingles >> np.uint32(15)
        width *= 2
    edges = np.stack([starts, ends], 1).ravel()
    edges[-1] = min(edges[-1], len(shingles) - 1)
    odd = np.random.default_rng(8).integers(1 << 31, size=BANDS * ROWS, dtype="uint32") * np.uint32(2) + np.uint32(1)
    keys = np.empty((len(lines), BANDS), "uint64")
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, "uint64")
        for factor in odd[band * ROWS : (band + 1) * ROWS]:
            least = np.minimum.reduceat(shingles * factor, edges)[::2]
            key = (key ^ least) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys.view("int64")


def shingles(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def similarity(a: str, b: str) -> float:
    """The Jaccard similarity of two lines' sets of shingles."""
    one, other = shingles(a), shingles(b)
    shared = len(one & other)
    return shared / (len(one) + len(other) - shared)


def links_between(groups: np.ndarray, lines: list[str]) -> Iterator[tuple[int, int]]:
    """Places of alike lines, enough of them to join all ``groups`` that hold a pair of alike lines.

    Bit maps of the shingles bound what two lines can share; only pairs that pass are
    compared exactly.
    """
    width = 1 << min(14, max(10, 2 + max(map(len, lines)).bit_length()))
    sizes, maps = np.empty(len(lines), "int64"), np.empty((len(lines), width // 64), "uint64")
    for i, line in enumerate(lines):
        found = shingles(line)
        marked = np.zeros(width, bool)
        marked[np.fromiter(map(hash, found), "int64", len(found)) & (width - 1)] = True
        sizes[i], maps[i] = len(found), np.packbits(marked).view("uint64")
    # Shingles that share a bit with another of their line may be shared, too.
    hidden = sizes - np.bitwise_count(maps).sum(1, dtype="int64")
    groups = groups.copy()
    for i in range(1, len(lines)):
        others = np.flatnonzero(groups[:i] != groups[i])
        shared = np.bitwise_count(maps[others] & maps[i]).sum(1, dtype="int64") + np.minimum(hidden[others], hidden[i])
        near = (1 + SIMILARITY) * shared >= SIMILARITY * (sizes[others] + sizes[i]) - 1e-6
        for j in others[near].tolist():
            if groups[j] != groups[i] and similarity(lines[i], lines[j]) >= SIMILARITY:
                yield i, j
                groups[groups == groups[j]] = groups[i]


def _new_lines(batches: Iterator[pd.DataFrame], wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Hashes and texts of the different lines of a task, some ten thousand at a time."""
    seen: set[int] = set()
    waiting: set[str] = set()

    def different() -> tuple[np.ndarray, list[str]]:
        lines = list(waiting)
        waiting.clear()
        hashes = line_hashes(lines)
        fresh = np.array([h not in seen for h in hashes.tolist()], bool)
        if wanted is not None:
            fresh &= in_bits(wanted, hashes)
        if len(seen) > 1_000_000:
            seen.clear()
        kept = hashes[fresh]
        seen.update(kept.tolist())
        return kept, [line for line, new in zip(lines, fresh.tolist(), strict=True) if new]

    for batch in batches:
        for text in batch["text"]:
            waiting.update(map(normal_line, (text or "").split("\n")))
            waiting.discard("")
            if len(waiting) > 5_000:
                yield different()
    if waiting:
        yield different()


def alike_lines(texts: DataFrame) -> DataFrame:
    """Groups (``node``, ``component``) of different lines of the column ``text`` that are alike."""

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, lines in _new_lines(batches):
            if lines:
                keys = band_keys(lines)
                yield pd.DataFrame(
                    {"band": keys.ravel(), "next": np.roll(keys, -1, 1).ravel(), "node": np.repeat(hashes, BANDS)}
                )

    # First, each line of a band is compared with the least one and with the one before it. Lines
    # that agree in the next band, too, stand together, so that groups which share a band don't mix.
    band, in_band = Window.partitionBy("band"), Window.partitionBy("band").orderBy("next", "node")
    banded = stored(
        texts.mapInPandas(bands, "band bigint, next bigint, node bigint")
        .withColumn("first", F.first("node").over(in_band))
        .withColumn("before", F.lag("node").over(in_band))
        .withColumn("least", F.min("node").over(band))
        .withColumn("most", F.max("node").over(band))
        .where("least < most")
        .select("band", "node", "first", "before"),
        "line-bands",
    )
    near = banded.where("node <> first and node <> before")
    pairs = stored(
        near.select(F.col("node").alias("a"), F.explode(F.array("first", "before")).alias("b")).distinct(), "line-pairs"
    )
    wanted = hash_bits(pairs.select("a").union(pairs.select("b")), "a", FILTER_BITS)

    def texts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for hashes, lines in _new_lines(batches, wanted):
            yield pd.DataFrame({"node": hashes, "line": pd.Series(lines, dtype="object")})

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    lines = stored(
        texts.mapInPandas(texts_of, "node bigint, line string").join(nodes, "node", "left_semi").dropDuplicates(["node"]),
        "line-texts",
    )

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y) >= SIMILARITY for x, y in zip(a, b, strict=True)], dtype="bool")

    checked = (
        pairs.join(lines.select(F.col("node").alias("a"), F.col("line").alias("line_a")), "a")
        .join(lines.select(F.col("node").alias("b"), F.col("line").alias("line_b")), "b")
        .where(alike("line_a", "line_b"))
    )
    links = stored(checked.select("a", "b"), "line-links")

    # Then the bands that still hold several groups; of up to three lines, all pairs were compared.
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in whole_tiles(batches):
            nodes, groups, found = rows["node"].to_numpy(), rows["component"].to_numpy(), set()
            for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
                pairs = links_between(groups[start:end], rows["line"].iloc[start:end].tolist())
                found.update((nodes[start + i], nodes[start + j]) for i, j in pairs)
            yield pd.DataFrame(list(found), columns=["a", "b"])

    members = mixed_tiles(banded.select(F.col("band").alias("key"), "node").distinct(), components(links), least=4)
    rest = by_tile(members.join(lines, "node")).mapInPandas(search, "a bigint, b bigint")
    return components(links.union(rest))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to remove: document, number of the line from 0, and the group it belongs to.

    Of each group of alike or equal lines, the first of the document with the smallest key
    stays. Lines without a character beside white space are no one's copy; a NULL or empty
    text has no lines. Documents are told apart by their key.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owners, places = [], [], []
            for doc, body in zip(batch["doc"], batch["text"], strict=True):
                for at, line in enumerate((body or "").split("\n")):
                    if line := normal_line(line):
                        found.append(line)
                        owners.append(doc)
                        places.append(at)
            yield pd.DataFrame({"doc": owners, "line": places, "node": line_hashes(found)})

    numbered = stored(rows.where("doc is not null").mapInPandas(number, "doc bigint, line int, node bigint"), "lines")
    groups = alike_lines(rows.select("text"))
    repeated = numbered.groupBy("node").count().where("count > 1").select("node")
    grouped = (
        repeated.join(groups, "node", "full_outer").select("node", F.coalesce("component", "node").alias("component"))
    )
    members = stored(numbered.join(grouped, "node"), "line-groups")
    kept = members.groupBy("component").agg(F.min(F.struct("doc", "line")).alias("kept"))
    return (
        members.join(kept, "component")
        .where(F.struct("doc", "line") != F.col("kept"))
        .select(F.col("doc").alias(key), "line", F.col("component").alias("group"))
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines; columns and their order stay.

    A document that has no line left goes. One that lost none is as it was. ``n_chars``,
    where there is such a column, follows the new text.
    """
    gone = repeated_lines(docs, key, text).groupBy(F.col(key).alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{key}`").alias("_key"))
    body = F.col("row").getField(text)

    def without_gone(lines: Column) -> Column:
        # By set difference of line numbers, which stays linear for a text of many lines.
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    cleaned = (
        whole.join(gone, F.col("_key") == F.col("_doc"), "left")
        .withColumn("_text", F.when(F.col("_gone").isNull(), body).otherwise(bind(F.split(body, "\n"), without_gone)))
        .where(F.col("_gone").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    )
    changed = {text: F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_gone").isNull(), F.col("row.n_chars")).otherwise(
            F.length("_text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
