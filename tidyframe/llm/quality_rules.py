"""Line-first cleaning of documents with DataFrame functions only.

Every line is judged by itself: lines that fail a rule are removed, and a document
that loses too much of its text that way is rejected as a whole.

- *punctuation*: a short line without any sentence end is a heading or a fragment; a
  line in which many words carry symbols or doubled exclamation marks is decoration.
- *navigation*: menus, breadcrumbs and flattened tables, i.e. many words set apart by
  ``|``, ``»``, ``>`` or ``•``.
- *boilerplate*: notices about licenses, rights, cookies, scripts and privacy.

Besides, a document fails on too few words or on repeating itself. It is one
projection: no shuffle, whatever a source's share of the documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import SPACE, bind

#: A sentence end, with closing quotes or brackets after it.
SENTENCE_END = r"""[.!?…。！？][\"'”’»)\]]*([\x20\x09-\x0D]|$)"""
DECORATION = r"[#*$%&|<>~^!?]{2,}"
SEPARATOR = " [|»>•·] "
#: Phrases of notices that are not part of a text.
NOTICES = (
    "licensed under",
    "all rights reserved",
    "cookie policy",
    "cookie settings",
    "accept cookies",
    "uses cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
)


def _repeated_words(words: Column, window: int) -> Column:
    """Words standing in a window of ``window`` words that occurs at least twice.

    Windows are compared by 64-bit hashes within one document.
    """

    def windows(hashed: Column) -> Column:
        starts = F.slice(hashed, F.lit(1), F.greatest(F.size(hashed) - (window - 1), F.lit(0)))
        return F.transform(
            starts, lambda h, i: F.xxhash64(h, *[F.get(hashed, i + k) for k in range(1, window)])
        )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        at = bind(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        o,
                        lambda x, k: (F.get(o, k - 1)["h"] == x["h"]) | (F.get(o, k + 1)["h"] == x["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        steps = bind(
            at,
            lambda a: F.transform(
                a, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(a, k + 1) - p, F.lit(window)))
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(
        bind(F.transform(words, lambda word: F.xxhash64(word)), windows),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def line_fails(
    line: Column, heading_words: int = 10, chars_per_mark: int = 25, notice_chars: int = 300
) -> Column:
    """Whether a line that holds a word breaks a rule.

    ``heading_words``: a line without a sentence end needs as many words. ``chars_per_mark``:
    a line with more than one decoration, or separator, per so many characters fails.
    ``notice_chars``: a longer line that holds a notice's phrase is a text about it.
    """
    marks = F.length(line) / chars_per_mark

    def notice(lowered: Column) -> Column:
        return reduce(or_, [F.contains(lowered, F.lit(phrase)) for phrase in NOTICES])

    return (
        (~line.rlike(SENTENCE_END) & (F.size(F.split(F.trim(line), SPACE + "+")) < heading_words))
        | (F.regexp_count(line, F.lit(DECORATION)) > marks)
        | (F.regexp_count(line, F.lit(SEPARATOR)) > marks)
        | ((F.length(line) < notice_chars) & bind(F.lower(line), notice))
    )


def judged(
    text: Column,
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_lost_share: float = 0.5,
) -> Column:
    """A struct with a text's counts, its cleaned text and whether the document is kept.

    NULL and empty texts hold no word and are rejected. Lines without a word are
    neither judged nor kept. The order of the remaining lines stays.

    ``max_lost_share``: a document that loses more of its text is rejected. One half was
    chosen on documents labelled good or bad: of those that lose more, none was good, while
    a limit of about one third costs good ones.
    """
    source = F.coalesce(text, F.lit(""))

    def report(parts: Column, words: Column, lines: Column, good: Column) -> Column:
        n_words = F.size(words).cast("long")
        repeated = _repeated_words(words, 5).cast("long")
        # One part more than there are spaces.
        chars = (F.length(source) - F.size(parts) + 1).cast("long")
        clean = F.array_join(good, "\n")
        failed = bind(repeated, lambda r: F.struct(
            r.alias("n_repeat_words"),
            ((n_words < min_words) | (100 * r > max_repeated_percent * n_words)).alias("base_failed"),
        ))
        whole = F.length(F.array_join(lines, "\n"))
        return bind(failed, lambda f: F.struct(
            n_words.alias("n_words"),
            chars.alias("word_chars"),
            F.regexp_count(source, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            f["n_repeat_words"].alias("n_repeat_words"),
            f["base_failed"].alias("base_failed"),
            (~f["base_failed"] & (F.length(clean) >= (1 - max_lost_share) * whole)).alias("kept"),
            (F.size(lines) - F.size(good)).cast("long").alias("n_removed_lines"),
            clean.alias("clean_text"),
        ))

    lines = F.filter(F.split(source, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        F.split(source, SPACE),
        lambda parts: bind(
            F.array_remove(parts, ""),
            lambda words: bind(
                lines,
                lambda ls: bind(
                    F.filter(ls, lambda line: ~line_fails(line)),
                    lambda good: report(parts, words, ls, good),
                ),
            ),
        ),
    )


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the cleaned text; columns and their order stay.

    ``n_chars``, where there is such a column, follows the new text.
    """
    passing = F.filter(F.array(judged(F.col(text))), lambda r: r["kept"])
    # A generator instead of a filter: the judgement is not computed again for the predicate.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.explode(passing).alias("judged"))
    changed = {text: F.col("judged.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("judged.clean_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
