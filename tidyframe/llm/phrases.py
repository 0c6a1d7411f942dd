"""Phrases whose words keep company, from a weighted graph of overlapping word sequences.

An edge of the graph is a sequence of the longest length looked for; it leads from the
sequence without its last word to the one without its first, and weighs as much as it
occurs. Only edges are counted in the text. A shorter phrase occurs as often as edges leave
the nodes that begin with it, plus the times that a piece of text ends with it before an
edge is complete. Where all that passes through a phrase goes on to one longer phrase, the
path doesn't branch, and the two are compacted into the longer one.

Most sequences of a text are rare, and no frequent phrase holds a rare pair of words. So
pairs are counted first, and text is cut between the words of rare ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyframe.llm.common import hash_bits, in_bits, stored

#: Words of the longest phrases.
LONGEST = 5
#: Occurrences that make a phrase frequent.
LEAST = 100
FILTER_BITS = 26
#: Bytes of text that a task looks at together.
CHUNK = 500_000

#: Ends a piece of text. This byte never occurs in UTF-8.
END = b"\xff"
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, about ``CHUNK`` bytes at a time, as lower-cased words and piece ends."""

    def words(texts: list[bytes]) -> list[bytes]:
        return (END.join(texts) + END).replace(END, b" " + END + b" ").split()

    for batch in batches:
        langs = batch["lang"]
        for lang in langs.unique():
            held, size = [], 0
            for text in batch["text"].filter(pc.equal(langs, lang)).cast(pa.binary()):
                held.append(text.as_py().lower().translate(_ENDS))
                size += len(held[-1])
                if size > CHUNK:
                    yield lang.as_py(), words(held)
                    held, size = [], 0
                    # Arrow keeps what it has freed, and many workers share a machine's memory.
                    pa.default_memory_pool().release_unused()
            yield lang.as_py(), words(held)


def _rows(n: np.ndarray | list[int], **columns: object) -> pa.RecordBatch:
    """Rows of a count and other columns; a single text or None stands in every row."""
    made = []
    for column in columns.values():
        if column is None or isinstance(column, str):
            column = pa.repeat(pa.scalar(column, pa.string()), len(n))
        elif isinstance(column, list):
            column = pa.array(column, pa.binary()).cast(pa.string())
        made.append(pa.array(column))
    return pa.RecordBatch.from_arrays([*made, pa.array(n, pa.int64())], [*columns, "n"])


def _pairs(lang: str, words: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words as numbers, where a word is followed by another one in its piece, and a hash of each two."""
    from xxhash import xxh3_64_intdigest

    numbers = pa.array(words, pa.binary()).dictionary_encode()
    seed = xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))
    known = numbers.dictionary.to_pylist()
    hashes = np.array([xxh3_64_intdigest(word, seed) for word in known], "uint64")[numbers.indices.to_numpy()]
    mixed = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    is_word = numbers.indices.to_numpy() != (known.index(END) if END in known else -1)
    return numbers, is_word[:-1] & is_word[1:], (mixed ^ (mixed >> np.uint64(32))).view("int64")


def _frequent_words_and_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Frequent words, hashes of frequent pairs, and as the empty word the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            numbers, paired, hashes = _pairs(lang, words)
            found = numbers.value_counts()
            counts = {v: n for v, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True) if v != END}
            times = [sum(counts.values()), *counts.values()]
            yield _rows(times, lang=lang, word=[b"", *counts], pair=np.zeros(len(times), "int64"))
            pairs, times = np.unique(hashes[paired], return_counts=True)
            yield _rows(times, lang=None, word=None, pair=pairs)

    counted = texts.mapInArrow(count, "lang string, word string, pair bigint, n bigint")
    return counted.groupBy("lang", "word", "pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _edges(texts: DataFrame, common: np.ndarray, longest: int) -> DataFrame:
    """Each sequence of ``longest`` words with its weight, and each shorter one that ends a piece.

    Pieces are also cut between two words whose pair is not among the ``common`` ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            _, paired, hashes = _pairs(lang, words)
            paired &= in_bits(common, hashes)
            linked = np.append(paired, False)
            size, reaches = np.ones(len(words), "int64"), np.ones(len(words), "bool")
            for k in range(min(longest - 1, len(words))):
                reaches &= np.concatenate([linked[k:], np.zeros(k, "bool")])
                size += reaches
            at = np.flatnonzero(size > 1)
            found = Counter(b" ".join(words[i : i + n]) for i, n in zip(at.tolist(), size[at].tolist(), strict=True))
            yield _rows(list(found.values()), lang=lang, phrase=list(found))

    counted = texts.mapInArrow(count, "lang string, phrase string, n bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(phrase: str, words: Column) -> Column:
    """The first ``words`` words of a phrase, or the last ones if negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def frequent_phrases(
    docs: DataFrame, count: int, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST
) -> DataFrame:
    """Per language, the ``count`` phrases whose words most prefer each other's company.

    Phrases have 2 to ``longest`` words and ``least`` occurrences (``a``) at least. Words
    stand between spaces or tabs with A-Z lower-cased; marks (``.,;:!?``) and line breaks end
    a piece, and no phrase crosses them. A phrase can be cut into a first part and a rest,
    which occur ``l`` and ``r`` times; its score is 1000 * a * n / (l * r), rounded down, at
    the cut where that is least (the first such), with ``n`` words in the language. Phrases
    that only ever occur within one longer frequent phrase are left out. Ranks go by score,
    then ``a``, then the phrase.

    A NULL text is empty; a NULL language is ``und``. Repeated rows count each time. No text,
    no result.
    """
    texts = docs.select(
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang")
    )
    common = stored(_frequent_words_and_pairs(texts, least), "phrase-words")
    # Stored by itself, the short list of languages has a known size.
    totals = stored(common.where("word = ''").select("lang", F.col("n").alias("total")), "phrase-languages")
    edges = _edges(texts, hash_bits(common.where("word is null"), "pair", FILTER_BITS), longest)

    # What flows through a node: all edges and piece ends that begin with its words.
    words = F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1
    begins = F.explode(F.transform(F.sequence(F.lit(2), words), lambda k: F.struct(k.alias("size"), _part("phrase", k).alias("phrase"))))
    flows = edges.select("lang", begins.alias("begin"), "n").groupBy("lang", "begin.size", "begin.phrase").agg(F.sum("n").alias("n"))
    frequent = stored(flows.where(F.col("n") >= least), "phrases")

    # Unary steps: all of a phrase's flow goes on to, or comes from, the same longer one.
    size = F.col("size")
    inner = F.explode(F.array(_part("phrase", size - 1), _part("phrase", 1 - size)))
    longer = frequent.where("size > 2").select("lang", inner.alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    branching = frequent.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n")

    singles = common.where("word <> ''").select("lang", F.col("word").alias("phrase"), "n")
    parts = frequent.select("lang", "phrase", "n").union(singles)
    firsts, rests = (parts.select("lang", F.col("phrase").alias(c), F.col("n").alias(k)) for c, k in (("first", "l"), ("rest", "r")))
    cuts = branching.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _part("phrase", F.col("cut")), "rest": _part("phrase", F.col("cut") - size)})
    score = F.expr(
        "(cast(1000 * a as decimal(19,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))"
    )
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    least_cut = F.min(F.struct("score", "cut", "l", "r", F.col("total").alias("n"))).alias("least")
    ranked = scored.groupBy("lang", "phrase", "a").agg(least_cut).select("lang", "phrase", "a", "least.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
