"""What several corpus operators share: words, let-bindings and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.storage import stored

#: ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once.

    A column that a lambda refers to is inlined into it and computed again for every
    element; a lambda's own variable is not.
    """
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def hash_bits(df: DataFrame, hashed: str, bits: int) -> np.ndarray:
    """A bit map of ``2 ** bits`` bits in which the lowest bits of each hash are set.

    Lets tasks drop most rows that a join on the hash would drop. Its size is fixed: with
    ever more hashes it lets more rows pass, and the join that follows still decides.
    """
    place = F.col(hashed).bitwiseAND(F.lit((1 << bits) - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = np.zeros(1 << (bits - 6), "int64")
    rows = df.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(one).alias("bits")).toPandas()
    words[rows["word"].to_numpy("int64")] = rows["bits"].to_numpy("int64")
    return words


def in_bits(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` have their bit set."""
    bits = len(words).bit_length() + 5
    at = hashes & ((1 << bits) - 1)
    return (words[at >> 6] >> (at & 63)) & 1 != 0


class Memo(dict):
    """Values that ``__missing__`` adds, in bounded memory.

    When there are too many, those that came first stay: mostly they are needed often.
    """

    limit = 500_000

    def make_room(self) -> None:
        if len(self) > self.limit:
            often = list(islice(self.items(), self.limit // 4))
            self.clear()
            self.update(often)
