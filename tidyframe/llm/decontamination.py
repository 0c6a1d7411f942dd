"""Finding benchmark questions in documents, also when their numbers or names were changed.

Texts are turned into templates: numbers, units after numbers and names become typed
placeholders. Windows of template tokens are joined by their hash. A match counts only if
the values behind the placeholders were replaced consistently: equal values of the
question by equal values in the document, and different ones by different ones. Longer
windows of the words as they stand, in any letter case, find what was copied word for word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import Memo, hash_bits, in_bits

#: Tokens of a window, and how many of them must be plain words.
WINDOW, PLAIN = 8, 4
#: Tokens of a question that a document must hold to count as a leak; a shorter question, whole.
#: So many in a row are a leak by themselves.
LEAKED_TOKENS = 13
#: Words that are units when a number stands before them.
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yards mile miles meter meters metre metres mg g kg t lb lbs oz"
    " gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons"
    " s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years"
    " cent cents dollar dollars euro euros usd eur percent degrees watt watts volt volts joule joules mph kmh".split()
)
NUMBER = re.compile(r"[-+$€£]*\d[\d.,:/]*(%|[a-z]{0,3})")
SENTENCE_END = (".", "!", "?", ":", "…")
#: What surrounds a word without being part of it.
MARKS = ".,;:!?…\"'“”‘’«»()[]{}"
_NUMBER, _UNIT, _NAME, _ENDS = 1, 2, 4, 8
FILTER_BITS = 22


class _Tokens(Memo):
    """For each chunk of text, a 60-bit hash of its plain word above four flags."""

    def __missing__(self, chunk: str) -> int:
        from xxhash import xxh3_64_intdigest

        bare = chunk.strip(MARKS)
        word = bare.lower()
        flags = (
            _NUMBER * bool(NUMBER.fullmatch(word))
            | _UNIT * (word in UNITS)
            | _NAME * bare[:1].isupper()
            | _ENDS * chunk.rstrip("\"'”’»)]").endswith(SENTENCE_END)
        )
        value = (xxh3_64_intdigest(word) >> 5 << 4) | flags
        self[chunk] = value
        return value

    def of(self, text: str) -> np.ndarray:
        self.make_room()
        chunks = text.split()
        return np.fromiter(map(self.__getitem__, chunks), "int64", len(chunks))


def template(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template tokens, and the values behind their placeholders (0 at plain words)."""
    values = tokens >> 4
    number = tokens & _NUMBER != 0
    after_number = np.concatenate([[False], number[:-1]])
    starts = np.concatenate([[True], tokens[:-1] & _ENDS != 0])
    unit = (tokens & _UNIT != 0) & after_number
    name = (tokens & _NAME != 0) & ~starts
    kinds = np.select([number, unit, name], [1, 2, 3], 0)
    return np.where(kinds > 0, kinds, values), np.where(kinds > 0, values, 0)


def hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` tokens."""
    n = max(0, len(tokens) - size + 1)
    total = np.full(n, size, "uint64")
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + tokens[k : k + n].astype("uint64")
        total ^= total >> np.uint64(29)
    return total.view("int64")


def _windows(texts: DataFrame, sizes: list[tuple[bool, int]] | None, bits: np.ndarray | None) -> DataFrame:
    """Windows of ``id`` and ``text``, of template tokens or ``literal``.

    ``sizes`` holds pairs of ``literal`` and a size; without it, a short text is one window.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Tokens()
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                words = known.of(text or "")
                tokens, values = template(words)
                plain = np.concatenate([[0], np.cumsum(values == 0)])
                n = len(tokens)
                for literal, size in sizes or [(False, min(WINDOW, max(1, n))), (True, min(LEAKED_TOKENS, max(1, n)))]:
                    found = hashes(words >> 4 if literal else tokens, size)
                    telling = np.full(len(found), True)
                    if not literal and len(found):
                        telling = plain[size:] - plain[: len(found)] >= min(PLAIN, size)
                    if bits is not None:
                        telling &= in_bits(bits, found)
                    for i in np.flatnonzero(telling).tolist():
                        out.append((key, literal, int(found[i]), i, size, n, [] if literal else values[i : i + size]))
            yield pd.DataFrame(out, columns=["id", "literal", "hash", "at", "size", "n_tokens", "slots"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(
        cut, f"id {kind}, literal boolean, hash bigint, at int, size int, n_tokens int, slots array<bigint>"
    )


def misfits(slots: list[tuple[int, int, int]]) -> list[int]:
    """Places whose value was replaced otherwise at least as often, or whose new value stands for another as often.

    ``slots`` are a copy's places in the question, with the question's value and the document's.
    """
    often = Counter((asked, held) for _, asked, held in slots)
    ways: dict[tuple[str, int], list[int]] = defaultdict(list)
    for (asked, held), count in often.items():
        ways["asked", asked].append(count)
        ways["held", held].append(count)

    def rules(count: int, others: list[int]) -> bool:
        return count == max(others) and others.count(count) == 1

    return [
        at
        for at, asked, held in slots
        if not (rules(often[asked, held], ways["asked", asked]) and rules(often[asked, held], ways["held", held]))
    ]


def find_leaks(
    docs: DataFrame,
    questions: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    question_key: str = "item_id",
    question_text: str = "text",
) -> DataFrame:
    """A row for each document and question it holds, with the number of leaked tokens.

    ``changed`` is true if no copy has all of the question's own values. NULL and empty
    texts hold and are nothing; repeated rows of a key count as one document or question.
    A question of fewer tokens than a window must occur whole. Where a copy replaces a value
    in several ways, windows with the rarer ones don't count.
    """
    asked = _windows(
        questions.select(F.col(f"`{question_key}`").alias("id"), F.col(f"`{question_text}`").alias("text")), None, None
    )
    # One bit per window hash, in a map of fixed size: only possible matches leave the scan.
    bits = hash_bits(asked, "hash", FILTER_BITS)
    # At most WINDOW and LEAKED_TOKENS pairs.
    sizes = [(r["literal"], r["size"]) for r in asked.select("literal", "size").distinct().collect()]
    held = _windows(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")), sizes or [(False, WINDOW)], bits)

    q = asked.select(
        F.col("id").alias("question"), "literal", "hash", "size", F.col("at").alias("asked_at"), F.col("n_tokens").alias("asked_tokens"),
        F.col("slots").alias("asked_slots"),
    ).distinct()
    matches = held.drop("n_tokens").join(q, ["literal", "hash", "size"])

    def slot(pair: Column, k: Column) -> Column:
        return F.struct((F.col("asked_at") + k).alias("at"), pair["asked_slots"].alias("asked"), pair["slots"].alias("held"))

    slots = F.filter(F.transform(F.arrays_zip("asked_slots", "slots"), slot), lambda s: s["asked"] != 0)
    # A copy is a run of windows that lie equally far apart in both texts: never longer than the question.
    copies = matches.groupBy(
        "id", "question", "asked_tokens", "literal", "size", (F.col("at") - F.col("asked_at")).alias("shift")
    ).agg(F.collect_set("asked_at").alias("starts"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))

    @F.pandas_udf("array<int>")
    def misfits_of(at: pd.Series, asked: pd.Series, held: pd.Series) -> pd.Series:
        return pd.Series([misfits(list(zip(*copy, strict=True))) for copy in zip(at, asked, held, strict=True)], dtype="object")

    def fits(start: Column) -> Column:
        return ~F.exists("misfits", lambda at: (at >= start) & (at < start + F.col("size")))

    consistent = copies.withColumn("misfits", misfits_of("slots.at", "slots.asked", "slots.held"))
    tokens = F.flatten(F.transform(F.filter("starts", fits), lambda s: F.sequence(s, s + F.col("size") - 1)))
    return (
        consistent.withColumn("token", F.explode(F.array_distinct(tokens)))
        .withColumn("as_asked", F.forall("slots", lambda s: s["asked"] == s["held"]))
        .groupBy("id", "question", "asked_tokens", "token")
        .agg(F.max("as_asked").alias("as_asked"))
        .groupBy("id", "question", "asked_tokens")
        .agg(F.count("*").alias("leaked_tokens"), (~F.min("as_asked")).alias("changed"))
        .where(F.col("leaked_tokens") >= F.least(F.lit(LEAKED_TOKENS), F.col("asked_tokens")))
        .select(F.col("id").alias(key), F.col("question").alias(question_key), "leaked_tokens", "asked_tokens", "changed")
    )
