"""Quality rules learnt from labelled documents, as boosted trees over text statistics.

Every document is reduced to counts that Spark tasks take from the whole text. A
few fixed rules reject the worst; gradient-boosted trees judge the rest. More
symbols, repeated lines or repeated phrases can only lower a score, which the
trees obey by construction. They are fitted on the statistics of at most
``TRAINING_DOCUMENTS`` labelled documents and scored as flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumpulse.llm.labelled import labelled_sample
from forumpulse.llm.word_arrays import TextSlice, text_slices, window_hashes, word_hashes

TRAINING_DOCUMENTS = 20_000
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Direction in which each feature may move the score: 0 is free.
FEATURES = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated phrases": -1,
            "distinct words": 0, "digits": 0, "capitals": 0, "marks": 0, "line length": 0}
_KINDS = {"space": b" \t\n\v\f\r", "symbols": b"#*$%&|<>", "digits": b"0123456789",
          "capitals": bytes(range(65, 91)), "marks": b".,;:!?\"'()-", "lines": b"\n", "later bytes": bytes(range(0x80, 0xC0))}
_TABLES = {k: np.isin(np.arange(256), list(v)) for k, v in _KINDS.items()}


def _repeats(words: np.ndarray) -> tuple[int, int]:
    """(words in runs of three that occur twice or more, distinct words)."""
    runs = window_hashes(words, 3)
    _, place, count = np.unique(runs, return_inverse=True, return_counts=True)
    again = count[place] > 1 if len(runs) else np.zeros(0, bool)
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3 if len(runs) else 0):
        inside[k: k + len(runs)] |= again
    return int(inside.sum()), len(np.unique(words))


def _repeated_lines(data: bytes) -> int:
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def statistics(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(the counts named in BASE, the features named in FEATURES), a row for each document."""
    words, bounds = word_hashes(text)
    count = {k: np.diff(np.concatenate([[0], np.cumsum(t[text.data])])[text.offsets]) for k, t in _TABLES.items()}
    n = np.diff(bounds)
    repeats = np.array([_repeats(words[a:b]) for a, b in zip(bounds, bounds[1:])]).reshape(-1, 2)
    data = text.data.tobytes()
    lines = np.array([_repeated_lines(data[a:b]) for a, b in zip(text.offsets, text.offsets[1:])], dtype=np.int64)
    chars = np.diff(text.offsets) - count["later bytes"] - count["space"]
    base = np.stack([n, chars, count["symbols"], lines, repeats[:, 0]], axis=1)
    some, letters = np.maximum(n, 1), np.maximum(chars, 1)
    shares = [np.log1p(n), chars / some, count["symbols"] / letters, lines / (count["lines"] + 1), repeats[:, 0] / some,
              repeats[:, 1] / np.sqrt(some), count["digits"] / letters, count["capitals"] / letters,
              count["marks"] / letters, n / (count["lines"] + 1)]
    return base, np.stack(shares, axis=1)


@dataclass
class Trees:
    """Complete binary trees as arrays of (tree, node); a row goes right where its feature exceeds the limit."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    bias: float
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.15,
              bins: int = 64, least: float = 5.0, l2: float = 1.0) -> Trees:
    """Boosted trees for labels 0 and 1. ``directions`` has +1, -1 or 0 (free) for each feature."""
    share = (y.sum() + 1) / (len(y) + 2)
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)),
                float(np.log(share / (1 - share))), depth)
    if not len(y):
        return out
    limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    place = np.stack([np.searchsorted(e, c) for e, c in zip(limits, x.T)], axis=1)
    total = np.full(len(y), out.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        rows = {0: np.arange(len(y))}
        bounds = {0: (-np.inf, np.inf)}
        for node in range(2 * inner + 1):
            own, (low, high) = rows[node], bounds[node]
            g, h = slope[own].sum(), bend[own].sum()
            if node >= inner:
                value = rate * np.clip(g / (h + l2), low, high)
                out.value[t, node - inner] = value
                total[own] += value
                continue
            best, cut, middle = 1e-6, None, 0.0
            for f, direction in enumerate(directions):
                if not len(limits[f]):
                    continue
                gl = np.cumsum(np.bincount(place[own, f], slope[own], len(limits[f]) + 1))[:-1]
                hl = np.cumsum(np.bincount(place[own, f], bend[own], len(limits[f]) + 1))[:-1]
                left, right = np.clip(gl / (hl + l2), low, high), np.clip((g - gl) / (h - hl + l2), low, high)
                gain = gl**2 / (hl + l2) + (g - gl) ** 2 / (h - hl + l2) - g**2 / (h + l2)
                gain[(hl < least) | (h - hl < least) | (direction * (right - left) < 0)] = 0
                k = int(np.argmax(gain))
                if gain[k] > best:
                    best, cut, middle = gain[k], (f, k), (left[k] + right[k]) / 2
            right = np.zeros(len(own), dtype=bool)
            lower = upper = (low, high)
            if cut:
                f, k = cut
                out.feature[t, node], out.limit[t, node] = f, limits[f][k]
                right = place[own, f] > k
                if directions[f]:
                    lower, upper = (low, middle), (middle, high)
                    if directions[f] < 0:
                        lower, upper = upper, lower
            rows |= {2 * node + 1: own[~right], 2 * node + 2: own[right]}
            bounds |= {2 * node + 1: lower, 2 * node + 2: upper}
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> Trees:
    """Trees for the documents whose ``label`` is 0 or 1."""
    names = [f"f{i}" for i in range(len(FEATURES))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.concatenate([np.zeros((0, len(names))), *(statistics(t)[1] for t in text_slices(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), *map(pa.array, x.T.copy())], names=["place", "label", *names])

    schema = ", ".join(["place long", "label double", *(f"{n} double" for n in names)])
    rows = labelled_sample(docs, labels, label, most).mapInArrow(run, schema).collect()  # numbers of a bounded sample
    data = np.array(sorted(map(tuple, rows)), dtype=float).reshape(-1, len(names) + 2)
    return fit_trees(data[:, 2:], data[:, 1], list(FEATURES.values()))


def quality(docs: DataFrame, trees: Trees, least_words: int = 50, most_repeats: float = 0.5, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the BASE counts, base_failed, score and kept.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeats`` of them in repeated runs of
    three. ``kept``: not so, and a score of at least ``threshold``. Null and empty texts count as no words and
    fail. Repeated rows are judged alike; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [statistics(t) for t in text_slices(batch.column("text"))]
            base = np.concatenate([np.zeros((0, len(BASE)), np.int64), *(p[0] for p in parts)])
            score = trees.scores(np.concatenate([np.zeros((0, len(FEATURES))), *(p[1] for p in parts)]))
            failed = (base[:, 0] < least_words) | (base[:, 4] > most_repeats * base[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, base.T.copy()), pa.array(failed), pa.array(score), pa.array(~failed & (score >= threshold))],
                names=["doc_id", *BASE, "base_failed", "score", "kept"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} long' for c in BASE)}, base_failed boolean, score double, kept boolean")
