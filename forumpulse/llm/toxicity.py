"""Toxicity scores from a sparse logistic regression on hashed words.

Features are the words of a text, pairs of neighbours and pairs with one word
between them, lower-cased, hashed to ``2 ** BITS`` places and counted once per
document. FTRL-proximal learning gives every weight its own rate and drives most
of them to exactly zero (L1), so the model is small enough to send to every task.
It is fitted on at most ``TRAINING_DOCUMENTS`` labelled documents, by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from forumpulse.llm.labelled import labelled_sample
from forumpulse.llm.word_arrays import MARKS, TextSlice, mix, text_slices, word_hashes

BITS = 18
TRAINING_DOCUMENTS = 12_000
THRESHOLD = 0.7
_BIAS = 1 << BITS


def features(text: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(document of the slice, feature) for every word, pair and skip pair, repeats included."""
    words, bounds = word_hashes(text, lower=True, separators=MARKS)
    owner = np.repeat(np.arange(len(text)), np.diff(bounds))
    places, owners = [words], [owner]
    for gap in (1, 2):
        together = owner[gap:] == owner[:-gap]
        places.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[together])
        owners.append(owner[gap:][together])
    return np.concatenate(owners), (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64)


class FtrlProximal:
    """Logistic regression learnt one example at a time."""

    def __init__(self, size: int, rate: float = 1.0, smooth: float = 1.0, l1: float = 20.0, l2: float = 1.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.gradients, self.squares = np.zeros(size), np.zeros(size)
        self.free = size - 1  # the bias is not shrunk

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, l1 = self.gradients[at], np.where(at == self.free, 0.0, self.l1)
        step = (self.smooth + np.sqrt(self.squares[at])) / self.rate + np.where(at == self.free, 0.0, self.l2)
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / step, 0.0)

    def learn(self, at: np.ndarray, label: float) -> None:
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        squares = self.squares[at]
        self.gradients[at] += g - (np.sqrt(squares + g * g) - np.sqrt(squares)) / self.rate * w
        self.squares[at] = squares + g * g


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_DOCUMENTS,
                 epochs: int = 12) -> np.ndarray:
    """Weights of all features and the bias, from documents whose ``label`` is 0 or 1; zeros if there are none."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            given = batch.column("label").to_numpy()
            for text in text_slices(batch.column("text")):
                owner, place = features(text)
                both = np.unique(owner << BITS | place)
                edges = np.searchsorted(both >> BITS, np.arange(len(text) + 1))
                for i in range(len(text)):
                    own = np.append(both[edges[i]: edges[i + 1]] & (_BIAS - 1), _BIAS).astype(np.int32)
                    examples.append((own, given[text.first + i]))
        model = FtrlProximal(_BIAS + 1)
        for _ in range(epochs if examples else 0):
            for at, y in examples:
                model.learn(at, y)
        weights = model.weights(np.arange(_BIAS + 1))
        some = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(weights[some])], names=["place", "weight"])

    sample = labelled_sample(docs, labels, label, most).repartition(1).sortWithinPartitions("place", "doc_id")
    weights = np.zeros(_BIAS + 1)
    for row in sample.mapInArrow(train, "place long, weight double").collect():  # at most one per feature
        weights[row["place"]] = row["weight"]
    return weights


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column score: the chance that the text is toxic.

    Null and empty texts get the chance of a text without features. Repeated rows score alike. A column that
    is already named score is replaced.
    """
    weights = weights.astype(np.float32)
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for text in text_slices(batch.column("text")):
                owner, place = features(text)
                some = weights[place] != 0
                both = np.unique(owner[some] << BITS | place[some])
                total = np.bincount(both >> BITS, weights[both & (_BIAS - 1)], minlength=len(text)) + weights[_BIAS]
                scores.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
            yield batch.append_column("score", pa.array(np.concatenate(scores)))

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
