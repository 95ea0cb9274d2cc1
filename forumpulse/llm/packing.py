"""Packing documents into training sequences of a fixed token capacity.

How many sequences are needed depends only on how often each length occurs, so
the plan is made from the histogram of lengths, which has at most one row per
possible length whatever the size of the collection:

1. Enumerate patterns of one to three lengths (in steps of ``capacity / 256``)
   that fill a sequence.
2. Find repeat counts for them by non-negative least squares against the
   histogram and round them down.
3. Put the documents that are left over where they fit best, longest first,
   into the space that the patterns leave and then into further sequences.

A plan is a list of runs: "the next ``count`` documents of this length go to the
sequences from ``sequence`` on, at ``offset``". Every document finds its place by
its rank among the documents of its length, which Spark computes from counts
per task; no document passes through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.storage import stored
from forumpulse.llm.token_ids import SLICE_BYTES, encoder
from forumpulse.llm.word_arrays import text_slices

CAPACITY = 2048
SEPARATOR = 0
_STEPS = 256
RUN = np.dtype([("length", "i8"), ("rank", "i8"), ("count", "i8"), ("sequence", "i8"), ("offset", "i8")])


def full_patterns(steps: int) -> np.ndarray:
    """All ways to write ``steps`` as a sum of one to three sizes, as rows (a, b, c) with zeros for unused."""
    rows = [(steps, 0, 0)] + [(steps - b, b, 0) for b in range(1, steps // 2 + 1)]
    for c in range(1, steps // 3 + 1):
        rows += [(steps - c - b, b, c) for b in range(c, (steps - c) // 2 + 1)]
    return np.array(rows)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    limit = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if not len(gain) or gain.max() <= limit:
            break
        best = int(np.argmax(gain))
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / (x[low] - trial[low] + 1e-300))
            x += step * (trial - x)
            used &= x > limit
            x[~used] = 0
            if not used.any():
                return x
        x = trial
    return x


class _Plan:
    """Runs made so far, documents still to place and sequences with room."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.left = histogram.astype(np.int64).copy()
        self.rank = np.zeros(len(histogram), dtype=np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
        self._sizes: list[int] = []

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.rank[length]), count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def leave(self, free: int, sequence: int, count: int) -> None:
        if free > 0 and count > 0:
            if not self.room[free]:
                insort(self._sizes, free)
            self.room[free].append((sequence, count))

    def open(self, lengths: list[int], count: int) -> None:
        """``count`` new sequences that each begin with these lengths."""
        offset = 0
        for length in lengths:
            self.put(length, count, self.sequences, offset)
            offset += length
        self.leave(self.capacity - offset, self.sequences, count)
        self.sequences += count

    def best_fit(self, length: int) -> None:
        while self.left[length]:
            at = bisect_left(self._sizes, length)
            count = int(self.left[length])
            if at == len(self._sizes):
                each = min(self.capacity // length, count)
                self.open([length] * each, count // each)
                continue
            free = self._sizes[at]
            sequence, there = self.room[free].pop()
            if not self.room[free]:
                del self._sizes[at]
            used = min(count, there)
            self.put(length, used, sequence, self.capacity - free)
            self.leave(free - length, sequence, used)
            self.leave(free, sequence + used, there - used)


def plan_packing(histogram: np.ndarray) -> np.ndarray:
    """Runs (see ``RUN``) that place ``histogram[n]`` documents of each length n up to the capacity."""
    plan = _Plan(histogram)
    steps = min(_STEPS, plan.capacity)
    size = -(-np.arange(plan.capacity + 1) * steps // plan.capacity)  # in steps, rounded up
    wanted = np.bincount(size, weights=histogram, minlength=steps + 1)[1:]
    patterns = full_patterns(steps)
    makes = np.zeros((steps, len(patterns)))
    for column in patterns.T:
        some = column > 0
        np.add.at(makes, (column[some] - 1, np.flatnonzero(some)), 1)
    there = wanted > 0
    possible = ~(makes[~there] > 0).any(axis=0)
    makes, patterns = makes[:, possible], patterns[possible]
    repeats = np.floor(non_negative_least_squares(makes, wanted) + 1e-6).astype(np.int64)
    of_size = [np.flatnonzero(size == s)[::-1].tolist() for s in range(steps + 1)]
    for k in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[k])
        while todo > 0:
            *others, last = patterns[k][patterns[k] > 0]
            lengths: list[int] = []
            for s in others:
                lengths.append(next((n for n in of_size[s] if plan.left[n] > lengths.count(n)), 0))
            # The last document may be a little longer than its step, if that fills the sequence.
            free = plan.capacity - sum(lengths)
            lengths.append(next((n for n in range(free, of_size[last][-1] - 1, -1) if plan.left[n] > lengths.count(n)), 0))
            if 0 in lengths:
                break
            count = min(todo, *(int(plan.left[n]) // lengths.count(n) for n in lengths))
            plan.open(lengths, count)
            todo -= count
    for length in range(plan.capacity, 0, -1):
        plan.best_fit(length)
    return np.array(sorted(plan.runs), dtype=RUN)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its document, ids before it, length and checksum.

    Each document ends with ``separator``. Of a longer one the first piece takes what does not fill a
    sequence. ``task`` and ``place`` number the pieces of a length within the task that made them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64()).to_pylist()
            rows = []
            for text in text_slices(batch.column("text"), SLICE_BYTES):
                ids, bounds = encoder(tokenizer).encode(text)
                for i in range(len(text)):
                    own = np.append(ids[bounds[i]: bounds[i + 1]], separator).astype("<u4")
                    start, piece = 0, 0
                    while start < len(own):
                        end = start + ((len(own) - start - 1) % capacity + 1)
                        length = end - start
                        rows.append((doc_ids[text.first + i], piece, start, length, crc32(own[start:end].tobytes()),
                                     task, int(seen[length])))
                        seen[length] += 1
                        start, piece = end, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, _PIECE_TYPES)],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Null and empty
    texts are documents of the separator alone; repeated rows are separate documents; other columns are
    ignored; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, separator), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    runs = plan_packing(histogram)
    keys = (runs["length"] << 40) + runs["rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(keys, (length << 40) + rank, side="right") - 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(run["sequence"] + rank - run["rank"]), pa.array(run["offset"])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("place") + F.col("earlier"))
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
