"""Scoring documents with a subword language model that sums over all segmentations.

The pieces of an existing vocabulary get unigram probabilities from the training
documents. A word can be cut into pieces in many ways; a forward recursion in log space
adds up the probabilities of all of them, and a document's probability is the product
over its words and the end of the text.

All work is per distinct word. The corpus is reduced to word counts; each word's value is
computed once; documents get the values of frequent words from a table of fixed size, and
those of all other words by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import stored

#: Words whose values every task holds, and the bytes of the longest: about 20 MB in all.
FREQUENT_WORDS, FREQUENT_BYTES = 100_000, 64
#: Different words a task gathers before it hands on their counts.
GATHERED_WORDS = 300_000
SPACE_MARK = "▁"
LOG10 = math.log(10)
#: Stands for the end of a text; no word is empty.
END = b""


def words_in(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """Every word of the columns ``text`` and ``held_out``: its count, and that in training."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {True: Counter(), False: Counter()}

        def handed_on() -> pd.DataFrame:
            rows = [(w, n, 0 if held else n) for held, c in found.items() for w, n in c.items()]
            for counts in found.values():
                counts.clear()
            return pd.DataFrame(rows, columns=["word", "n", "c"])

        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"], strict=True):
                counts = found[bool(held_out)]
                counts.update(words_in(text))
                counts[END] += 1
                if sum(map(len, found.values())) > GATHERED_WORDS:
                    yield handed_on()
        yield handed_on()

    gathered = docs.select("text", "held_out").mapInPandas(count, "word binary, n bigint, c bigint")
    return gathered.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


class Lattice:
    """Log probabilities of words under unigram probabilities of a vocabulary's pieces."""

    def __init__(self, model: str, counts: dict[int, int] | None = None, ends: int = 0):
        import sentencepiece

        self.vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = range(self.vocabulary.get_piece_size())
        counts = counts or {}
        total = math.log(sum(counts.values()) + ends + len(pieces) + 1)
        self.end = math.log(ends + 1) - total
        self.scores: dict[str, float] = {}
        self.bytes = [0.0] * 256
        for piece in pieces:
            score = math.log(counts.get(piece, 0) + 1) - total
            name = self.vocabulary.id_to_piece(piece)
            if self.vocabulary.is_byte(piece):
                self.bytes[int(name[3:5], 16)] = score
            elif not (self.vocabulary.is_control(piece) or self.vocabulary.is_unknown(piece)):
                self.scores[name] = score
        self.longest = max(map(len, self.scores), default=1)

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probabilities of all ways to cut ``word`` into pieces.

        A character without a piece of its own is spelled by its UTF-8 bytes.
        """
        text, scores, longest, exp = SPACE_MARK + word, self.scores, self.longest, math.exp
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                forward[start] + score
                for start in range(max(0, end - longest), end)
                if (score := scores.get(text[start:end])) is not None
            ]
            if text[end - 1] not in scores:
                spelled = text[end - 1].encode("utf-8", "surrogatepass")
                ways.append(forward[end - 1] + sum(self.bytes[b] for b in spelled))
            best = max(ways)
            forward.append(best + math.log(sum([exp(way - best) for way in ways])) if len(ways) > 1 else best)
        return forward[-1]


def piece_counts(words: DataFrame, model: str) -> dict[int, int]:
    """How often the vocabulary's own segmentation uses each piece in training.

    At most one number for each piece of the vocabulary comes to the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Lattice(model).vocabulary
        found: Counter = Counter()
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"]]
            for pieces, n in zip(vocabulary.encode(texts, num_threads=1), batch["c"].tolist(), strict=True):
                for piece in pieces:
                    found[piece] += n
        yield pd.DataFrame(list(found.items()), columns=["piece", "n"])

    trained = words.where((F.col("c") > 0) & (F.col("word") != F.lit(END)))
    counted = trained.select("word", "c").mapInPandas(count, "piece int, n bigint")
    return {r["piece"]: r["n"] for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def score_documents(
    docs: DataFrame, held_out: Column, model: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log10 probabilities of whole documents under two models of the documents not held out.

    ``held_out`` says which documents the models don't learn from. ``base_score`` is that
    of a word model with add-one smoothing, ``score`` that of the subword lattice, and
    ``model`` the path of a vocabulary readable on every executor. A NULL or empty text is
    its end alone. Documents are told apart by their key; rows that share one are added up.
    """
    rows = docs.select(
        F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts = stored(word_counts(rows), "word-counts")
    totals = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.count_if(F.col("c") > 0).alias("v"),
        F.coalesce(F.max(F.when(F.col("word") == F.lit(END), F.col("c"))), F.lit(0)).alias("ends"),
    ).first()
    trained, base_total = totals["n"], math.log10(totals["n"] + totals["v"] + 1)
    pieces, ends = piece_counts(counts, model), totals["ends"]

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model, pieces, ends)
        for batch in batches:
            yield pd.DataFrame(
                {
                    "word": batch["word"],
                    "n": batch["n"],
                    "known": (batch["c"] > 0).astype("int64"),
                    "base": [math.log10(c + 1) - base_total for c in batch["c"].tolist()],
                    "lattice": [
                        (lattice.log_probability(w.decode("utf-8", "replace")) if w else lattice.end) / LOG10
                        for w in batch["word"]
                    ],
                }
            )

    values = stored(
        counts.mapInPandas(value, "word binary, n bigint, known bigint, base double, lattice double"), "word-values"
    )
    frequent = {
        bytes(r["word"]): (r["known"], r["base"], r["lattice"])
        for r in values.where(F.length("word") <= FREQUENT_BYTES).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    }
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document with what its frequent words add up to, and one for each other word."""
        often = shared.value
        for batch in batches:
            out = []
            for doc, body in zip(batch["doc"], batch["text"], strict=True):
                words = Counter(words_in(body))
                words[END] += 1
                tokens = known = 0
                base = lattice = 0.0
                for word, n in words.items():
                    tokens += n
                    if found := often.get(word):
                        known += n * found[0]
                        base += n * found[1]
                        lattice += n * found[2]
                    else:
                        out.append((doc, word, n, 0, 0, 0.0, 0.0))
                out.append((doc, None, 1, tokens, known, base, lattice))
            yield pd.DataFrame(out, columns=["doc", "word", "times", "tokens", "known", "base", "lattice"])

    parts = rows.select("doc", "text").mapInPandas(
        look_up,
        f"doc {rows.schema['doc'].dataType.simpleString()}, word binary, times bigint, tokens bigint, known bigint,"
        " base double, lattice double",
    )
    # A document's own row gets a key that is no word, so that such rows are spread and match nothing.
    keyed = parts.withColumn("word", F.coalesce("word", F.encode(F.concat(F.lit(" "), F.col("doc").cast("string")), "utf-8")))
    rare = values.select("word", *[F.col(c).alias(f"word_{c}") for c in ("known", "base", "lattice")])

    def total(name: str) -> Column:
        return F.sum(F.col(name) + F.coalesce(F.col("times") * F.col(f"word_{name}"), F.lit(0)))

    summed = keyed.join(rare, "word", "left").groupBy("doc").agg(
        F.sum("tokens").alias("n_tokens"),
        total("known").alias("n_known"),
        total("base").alias("base_score"),
        total("lattice").alias("score"),
    )
    return summed.select(
        F.col("doc").alias(key), "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score"
    )
