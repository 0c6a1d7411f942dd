"""Finding stretches of a text in which the same words come around again and again.

Two positions of a text belong to one class if what follows them begins with the same
words. Classes are united in order of how many words they share, the most first, as in
Kruskal's algorithm. Whenever two positions become neighbours in a class, and lie no
further apart than the words they share, the text between them repeats at once: they
begin a run, whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import Memo

#: Words of the shortest stretch that counts as a run.
SHORTEST = 12


class WordNumbers(Memo):
    """Numbers words as they come. What ``make_room`` keeps has the lowest numbers, so none is given twice."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _repeats(ids: np.ndarray, length: int) -> bool:
    """Whether ``length`` words in a row may occur twice; never false if they do."""
    windows = len(ids) - length + 1
    if windows < 2:
        return False
    mixed = np.zeros(windows, "uint64")
    for k in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + windows].astype("uint64")
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def neighbouring_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of the words that follow, and how many words each shares with the next.

    Doubles the number of words compared until all positions differ. The ranks of each
    step then tell how far two neighbours agree.
    """
    n = len(ids)
    ranks = [np.unique(ids, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        compared = 1 << (len(ranks) - 1)
        following = np.zeros(n, "int64")
        following[: n - compared] = ranks[-1][compared:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + following, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, "int64")
    for step in reversed(range(len(ranks))):
        rank = np.append(ranks[step], [-1])
        equal = (np.maximum(one, other) < n) & (rank[np.minimum(one, n)] == rank[np.minimum(other, n)])
        for moved in (one, other, shared):
            moved += equal * (1 << step)
    return order, shared


def runs(ids: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``ids``, in this order.

    A run holds its period at least twice and ``shortest`` words at least, and no
    neighbouring word continues it.
    """
    # A run of n words and period p has two positions, p apart, that share n - p words.
    least = max(1, -(-shortest // 2))
    if not _repeats(ids, least):
        return []
    order, shared = neighbouring_suffixes(ids)
    merges = np.flatnonzero(shared >= least)
    merges = merges[np.argsort(-shared[merges], kind="stable")]
    words, n = ids.tolist(), len(ids)
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = set()

    def root(position: int) -> int:
        while (above := parent.setdefault(position, position)) != position:
            parent[position] = position = parent[above]
        return position

    for a, b, common in zip(order[merges].tolist(), order[merges + 1].tolist(), shared[merges].tolist(), strict=True):
        a, b = root(a), root(b)
        if len(members.setdefault(a, [a])) < len(members.setdefault(b, [b])):
            a, b = b, a
        parent[b] = a
        large, small = members[a], members.pop(b)
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            for left, right in zip(large[max(0, at - 1) : at + 1], large[max(1, at) : at + 2], strict=False):
                if (
                    right - left <= common
                    and right - left + common >= shortest
                    # Positions further inside the same run, or that were neighbours before, say nothing new.
                    and (left == 0 or words[left - 1] != words[right - 1])
                    and (right + common == n or words[left + common] != words[right + common])
                ):
                    found.add((left, right - left + common, right - left))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Per document its number of words, its runs, and its text with each run cut to one period.

    Words stand between ASCII white space and are numbered from 0. A word is cut if any
    run holds it beyond its first period; the others are joined by a space. Every row is
    looked at by itself, so repeated rows give repeated results. NULL and blank texts have
    no words, no runs and an empty collapsed text. Other columns are left out.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = WordNumbers()
        for batch in batches:
            out = []
            for value in batch["text"]:
                numbers.make_room()
                words = (value or "").encode("utf-8", "surrogatepass").split()
                found = runs(np.fromiter(map(numbers.__getitem__, words), "int64", len(words)), shortest)
                n = len(words)
                if found:
                    kept = np.ones(n, "bool")
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                described = [dict(zip(("start", "length", "period"), run, strict=True)) for run in found]
                out.append((n, described, b" ".join(words).decode("utf-8", "surrogatepass")))
            columns = pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])
            yield pd.concat([batch[["key"]].reset_index(drop=True), columns], axis=1)

    # The key travels as text: pandas would make a column of integers with NULLs one of floats.
    rows = docs.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text"))
    run = "struct<start:bigint,length:bigint,period:bigint>"
    found = rows.mapInPandas(search, f"key string, n_words bigint, runs array<{run}>, collapsed string")
    return found.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "n_words", "runs", "collapsed")
