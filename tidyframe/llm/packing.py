"""Tokenizing documents and packing them into training sequences of equal length.

Packing works on the histogram of piece lengths, which has at most ``sequence`` rows
however large the corpus is: lengths are placed longest first, each into the packs that
are filled least, as patterns with a count. Documents never move for it. Every piece has
a rank among those of its length, and patterns own ranges of ranks, so a piece finds its
sequence and offset by a look-up.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.common import Memo, stored

PIECES_PER_BUCKET = 100_000
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class ChunkIds(Memo):
    """The ids of chunks of text without white space, as little-endian 32-bit bytes.

    The tokenizer splits at white space first, so a text's ids are those of its chunks.
    It also parts letters from marks, folds case and reads a word of letters as one unit,
    so such words go straight to the vocabulary's merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.bytes_of = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes:
        word = chunk.rstrip(punctuation)
        if word.isascii():
            plain = word.lower() if word.isalpha() else ""
        else:
            plain = word if word.isalpha() and word.islower() and is_normalized("NFC", word) else ""
        if not plain:
            ids = self.encode(chunk)
        elif plain != chunk:
            ids = self[plain] + self[chunk[len(word) :]] if len(word) < len(chunk) else self[plain]
        else:
            units = self.merge(plain if plain.isascii() else self.bytes_of(plain)[0][0])
            ids = struct.pack(f"<{len(units)}I", *[unit.id for unit in units])
        self[chunk] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        # Python's split also parts at the separators 1C-1F, which the tokenizer takes as marks.
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):
            return self.encode(text)
        self.make_room()
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(
    docs: DataFrame, tokenizer: str, sequence: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``sequence``.

    ``tokenizer`` is the path of a tokenizer file, readable on every executor. ``start``
    is the number of the document's ids before a piece, ``ids`` holds 32-bit
    little-endian ids. A NULL or empty text is the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = ChunkIds(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            found = []
            for doc, body in zip(batch["doc_id"], batch["text"], strict=True):
                ids = known.of_text(body or "") + end
                n = len(ids) // 4
                for start in range(0, n, sequence):
                    part = ids[4 * start : 4 * (start + sequence)]
                    found.append((doc, start, len(part) // 4, n, part))
            yield pd.DataFrame(found, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInPandas(
        cut, PIECE_SCHEMA
    )


def packing_patterns(histogram: dict[int, int], sequence: int) -> list[tuple[int, list[int]]]:
    """How often each combination of lengths is packed together.

    Shortest pack first: lengths come longest first, and each goes to the packs with the
    most room, or to new ones if it fits in none.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # filled, tie-breaker, how many, lengths as a chain
    made = 0
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left:
            if packs and packs[0][0] + length <= sequence:
                filled, _, count, chain = heapq.heappop(packs)
            else:
                filled, count, chain = 0, left, ()
            used = min(left, count)
            if used < count:
                made += 1
                heapq.heappush(packs, (filled, made, count - used, chain))
            made += 1
            heapq.heappush(packs, (filled + length, made, used, (length, chain)))
            left -= used
    patterns = []
    for _, _, count, chain in packs:
        lengths = []
        while chain:
            lengths.append(chain[0])
            chain = chain[1]
        patterns.append((count, lengths[::-1]))
    return patterns


def _slots(patterns: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Ranges of ranks per length, sorted: length, first rank, first sequence, offset."""
    ranked: dict[int, int] = {}
    rows, sequence_id = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = ranked.get(length, 0)
            rows.append((length, rank, sequence_id, offset))
            ranked[length] = rank + count
            offset += length
        sequence_id += count
    rows.sort()
    return tuple(np.array(rows, "int64").reshape(-1, 4).T)


def pack(pieces: DataFrame, sequence: int = 4096) -> DataFrame:
    """``pieces`` with the sequence and the offset in it that each is packed at.

    Needs the columns ``doc_id``, ``start`` and ``length`` (1 to ``sequence``) and keeps all
    others. Offsets in a sequence have no gaps. No pieces give no sequences.
    """
    kept = stored(pieces, "packing")
    counts = kept.groupBy("length").count().collect()  # at most ``sequence`` rows
    lengths, ranks, sequences, offsets = _slots(packing_patterns({r["length"]: r["count"] for r in counts}, sequence))
    # Ranks within a length, counted in buckets: one length may hold most of the pieces.
    buckets = 1 + sum(r["count"] for r in counts) // PIECES_PER_BUCKET
    dealt = kept.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("length", "bucket")
        .agg(F.count("*").alias("n"))
        .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", *[c for c in kept.columns if c not in ("doc_id", "start", "length")])

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wide = 1 << 48  # more than any rank
        at = np.searchsorted(lengths * wide + ranks, length.to_numpy() * wide + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    return (
        dealt.withColumn("nth", F.row_number().over(within) - 1)
        .join(bases, ["length", "bucket"])
        .withColumn("place", placed("length", F.col("nth") + F.col("base")))
        .select(*kept.columns, "place.sequence_id", "place.offset")
    )
