"""Personal data and secrets in texts, by fixed rules and by a trained sequence model.

E-mail and IP addresses, card and phone numbers have forms that rules state exactly. What
has no such form, like a password behind its name or a number written in groups, is found
by a linear-chain conditional random field over the shapes of words. It learns from a
small table of marked lines and decodes whole batches of documents by Viterbi in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyframe.llm.common import Memo
from tidyframe.llm.marked_lines import MARKED_LINES

RULES = ("email", "ip", "card", "phone")
LABELS = ("none", "contact", "number", "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: No match can begin within a run of digits, so a start there need not be tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = ".,;:!?\"'()[]{}<>"
Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the rules find, by kind and start; time is linear in the text."""
    spans, end = [], 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            at = match.start()
            before = text[max(end, text.rfind("@", end, at) + 1) : at]
            local = len(before) - len(before.rstrip(LOCAL))
            if local:
                spans.append(("email", at - local, match.end()))
                end = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


class Shapes(Memo):
    """For each word, a bit for each property of its shape."""

    NAMES = {
        "secret": "password passwort pass pwd secret token apikey api_key key credentials contraseña".split(),
        "contact": "tel phone telefon mobile call fax mail email e-mail contact reach llama appelez".split(),
        "number": "account iban card passport konto compte cuenta ssn number no nr".split(),
    }
    CHECKS = (
        lambda w: True,
        str.isalpha,
        lambda w: any(map(str.isdigit, w)),
        str.isdigit,
        lambda w: sum(map(str.isdigit, w)) >= 3,
        lambda w: sum(map(str.isdigit, w)) >= 8,
        lambda w: "@" in w[1:-1],
        lambda w: w.count(".") + w.count("-") >= 2,
        lambda w: w[:1] in ("+", "("),
        lambda w: re.search(r"[A-Za-z]+[=:][^\s/]{6}", w) is not None,
        lambda w: len(w) >= 12 and any(map(str.isdigit, w)) and any(map(str.isalpha, w)),
        lambda w: w in ("=", ":", "is", "ist", "est", "es"),
        *[lambda w, names=tuple(names): w.lower().rstrip("=:") in names for names in NAMES.values()],
    )

    def __missing__(self, chunk: str) -> int:
        word = chunk.strip(MARKS) or chunk
        value = 3 if word.isalpha() and len(word) > 14 else sum(1 << i for i, check in enumerate(self.CHECKS) if check(word))
        self[chunk] = value
        return value


def marked_words(line: str) -> tuple[list[str], list[int]]:
    """The words of a line and their labels; ``[kind:some words]`` marks a span."""
    words, labels = [], []
    for kind, marked, plain in re.findall(r"\[(contact|number|secret):([^\]]*)\]|([^\[]+)", line):
        for word in (marked or plain).split():
            words.append(word)
            labels.append(LABELS.index(kind or "none"))
    return words, labels


class RandomField:
    """A linear-chain conditional random field; a word's score looks at its neighbours' shapes, too."""

    def __init__(self, lines: list[str], steps: int = 400, decay: float = 1e-3):
        shapes, pairs = Shapes(), [marked_words(line) for line in lines]
        pairs = [pair for pair in pairs if pair[0]]
        n, size, k = len(pairs), max([len(w) for w, _ in pairs], default=1), len(LABELS)
        bits = len(Shapes.CHECKS)
        features = np.zeros((n, size, 3 * bits))
        gold, there = np.zeros((n, size), int), np.zeros((n, size), bool)
        for i, (words, labels) in enumerate(pairs):
            own = self._bits(np.array([shapes[w] for w in words]))
            features[i, : len(own), :bits] = own
            features[i, 1 : len(own), bits : 2 * bits] = own[:-1]
            features[i, : len(own) - 1, 2 * bits :] = own[1:]
            gold[i, : len(own)], there[i, : len(own)] = labels, True
        self.weights, self.moves = np.zeros((3 * bits, k)), np.zeros((k, k))
        true = np.eye(k)[gold] * there[..., None]
        linked = there[:, 1:] & there[:, :-1]
        true_moves = np.einsum("ntj,ntk,nt->jk", true[:, :-1], true[:, 1:], linked)
        state = [np.zeros_like(w) for w in (self.weights, self.moves) for _ in range(2)]
        for step in range(1, steps + 1):  # gradient ascent with Adam
            ones, twos = self._marginals(features @ self.weights, there)
            slopes = (
                np.einsum("ntf,ntk->fk", features, true - ones) - decay * n * self.weights,
                true_moves - twos - decay * n * self.moves,
            )
            for i, (weight, slope) in enumerate(zip((self.weights, self.moves), slopes, strict=True)):
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
                state[2 * i + 1] = 0.999 * state[2 * i + 1] + 0.001 * slope**2
                weight += 0.05 * state[2 * i] / (1 - 0.9**step) / (np.sqrt(state[2 * i + 1] / (1 - 0.999**step)) + 1e-8)
        # Scores of every possible shape, as the word itself, as the one before and the one after.
        every = self._bits(np.arange(1 << bits))
        self.own, self.before, self.after = ((every @ self.weights[i * bits :][:bits]).astype("float32") for i in range(3))

    @staticmethod
    def _bits(values: np.ndarray) -> np.ndarray:
        return (values[:, None] >> np.arange(len(Shapes.CHECKS)) & 1).astype("float64")

    def _marginals(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's labels, and expected numbers of each pair of labels."""

        def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
            most = x.max(axis, keepdims=True)
            return (most + np.log(np.exp(x - most).sum(axis, keepdims=True))).squeeze(axis)

        n, size, k = scores.shape
        forward, backward = np.zeros((n, size, k)), np.zeros((n, size, k))
        forward[:, 0] = scores[:, 0]
        for t in range(1, size):
            step = log_sum(forward[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(size - 2, -1, -1):
            step = log_sum(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        whole = log_sum(forward[:, -1], 1)[:, None, None]
        ones = np.exp(np.minimum(forward + backward - whole, 0)) * there[..., None]
        pair = forward[:, :-1, :, None] + self.moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - whole[..., None]
        return ones, (np.exp(np.minimum(pair, 0)) * there[:, 1:, None, None]).sum((0, 1))

    def decode(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """The most probable labels of each text, given as the shapes of its words."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        shapes = np.concatenate([texts[i] for i in order]) if len(texts) else np.zeros(0, int)
        scores = self.own[shapes]
        scores[1:] += self.before[shapes[:-1]]
        scores[:-1] += self.after[shapes[1:]]
        real = starts[sizes > 0]
        scores[real[1:]] -= self.before[shapes[real[1:] - 1]]  # no neighbours across texts
        scores[real[1:] - 1] -= self.after[shapes[real[1:]]]
        came, labels = np.zeros(scores.shape, "int8"), np.zeros(len(shapes), "int8")
        moves = self.moves.astype("float32")
        steps = sizes[0] if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(steps), "left")  # texts longer than t
        best = scores[starts[: active[0]]] if steps else None
        for t in range(1, steps):
            m = active[t]
            at, ways = starts[:m] + t, best[:m, :, None] + moves
            came[at] = ways.argmax(1)
            best[:m] = ways.max(1) + scores[at]
        if steps:
            last = best.argmax(1).astype("int8")
            for t in range(steps - 1, -1, -1):
                m = active[t]
                at = starts[:m] + t
                labels[at] = last[:m]
                last[:m] = came[at, last[:m]]
        found = [labels[:0]] * len(texts)
        for i, start, size in zip(order, starts, sizes, strict=True):
            found[i] = labels[start : start + size]
        return found


def _model_spans(text: str, labels: np.ndarray, taken: list[Span]) -> list[Span]:
    """Runs of words with one label, without marks around them or any part of ``taken``."""
    words, spans, i = [m.span() for m in WORD.finditer(text)], [], 0
    while i < len(words):
        j = i + 1
        if labels[i]:
            while j < len(words) and labels[j] == labels[i]:
                j += 1
            start, end = words[i][0], words[j - 1][1]
            start += len(text[start:end]) - len(text[start:end].lstrip(MARKS))
            end = start + len(text[start:end].rstrip(MARKS))
            if end > start and not any(s < end and start < e for _, s, e in taken):
                spans.append((LABELS[labels[i]], start, end))
        i = j
    return spans


def find_personal_data(
    docs: DataFrame, marked_lines: list[str] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document, the spans that the rules find and those that the model adds.

    A span is kind, start and end in characters, the end exclusive. The model's spans never
    overlap the rules'. ``marked_lines`` is the small table it learns from; the library has
    one. A NULL or empty text has no spans; repeated rows are searched each.
    """
    field = RandomField(MARKED_LINES if marked_lines is None else marked_lines)
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    kind = docs.schema[key].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Shapes()
        for whole in batches:
            for first in range(0, len(whole), 2_000):
                batch = whole.iloc[first : first + 2_000]
                texts, shapes = [text or "" for text in batch["text"]], []
                for body in texts:
                    known.make_room()
                    words = WORD.findall(body)
                    shapes.append(np.fromiter(map(known.__getitem__, words), "int64", len(words)))
                ruled = [rule_spans(body) for body in texts]
                added = [
                    _model_spans(body, labels, spans) if labels.any() else []
                    for body, labels, spans in zip(texts, field.decode(shapes), ruled, strict=True)
                ]
                rows = [[[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in part] for part in (ruled, added)]
                yield pd.DataFrame({"doc": batch["doc"].to_numpy(), "rules": rows[0], "model": rows[1]})

    found = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text")).mapInPandas(
        search, f"doc {kind}, rules {span}, model {span}"
    )
    return found.withColumnRenamed("doc", key)
