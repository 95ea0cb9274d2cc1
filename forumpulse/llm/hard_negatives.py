"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are integer inner products of scaled vectors. Every anchor is compared with all
rows, in blocks, but few pairs are scored in full. Each row of the index has a one-bit
code: the signs of its rotated offset from the block's centre. Beside it stand the alignment
(the offset's inner product with its unit code) and the length of the rest. Counting bits gives
the inner product of an anchor with the code; by Cauchy-Schwarz the rest can add no more than
the product of two lengths. So each score lies in a known interval. Rows whose interval
misses the wanted range, or can't reach the best ones, are passed over; the others are scored as
integers. The intervals always hold, so nothing is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.storage import stored

SCALE = 256
# Squared length of a scaled vector below which scores and their multiples by 100 fit 64 bits.
MOST_SQUARED = 2.0 ** 55
BLOCK_ROWS = 2048
BLOCK_ANCHORS = 128
_QUERY_BITS = 8
_INDEX = "ids binary, labels binary, vectors binary, centre binary, codes binary, alignments binary, rests binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


@cache
def _signs(width: int) -> np.ndarray:
    return np.random.default_rng(17).choice([-1.0, 1.0], size=(3, width))


def rotate(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` (a power of two wide) under one fixed random rotation: signs and Hadamard transforms, three times."""
    n, width = x.shape
    for signs in _signs(width):
        x, half = x * signs, 1
        while half < width:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        x = x / math.sqrt(width)
    return x


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def encode(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """(centre, codes, alignments, lengths of the rests) of a block of rows."""
    centre = vectors.mean(axis=0)
    turned = rotate(vectors - centre)
    alignments = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
    rests = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - alignments ** 2, 0.0))
    return centre, _pack(turned >= 0), alignments, rests


def score_intervals(anchors: np.ndarray, centre: np.ndarray, codes: np.ndarray, alignments: np.ndarray, rests: np.ndarray):
    """(lowest, highest) possible inner product of each anchor with each encoded row."""
    width = anchors.shape[1]
    root, turned = math.sqrt(width), rotate(anchors.astype(np.float64))
    floor = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - floor) / (2 ** _QUERY_BITS - 1), 1e-300)
    levels = np.rint((turned - floor) / step).astype(np.uint8)
    off = np.abs(turned - floor - step * levels).sum(axis=1, keepdims=True) / root
    raised = np.zeros((len(anchors), len(codes)), dtype=np.int64)
    for bit in range(_QUERY_BITS):
        plane = _pack((levels >> bit) & 1)
        for word in range(codes.shape[1]):
            raised += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int64) << bit
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    along = (step * (2 * raised - levels.sum(axis=1, dtype=np.int64)[:, None]) + floor * (2 * ones - width)) / root
    squared = (anchors.astype(np.float64) ** 2).sum(axis=1, keepdims=True)
    across = np.sqrt(np.maximum(squared - np.maximum(np.abs(along) - off, 0.0) ** 2, 0.0))
    middle = (anchors @ centre)[:, None] + alignments * along
    # The last term covers the rounding of floating-point sums.
    spread = alignments * off + rests * across + 1e-9 * np.sqrt(squared) * (alignments + rests + np.linalg.norm(centre)) + 1e-6
    return middle - spread, middle + spread


def scaled_rows(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, one per vec_id, components scaled to integers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2.0)))
    rows = rows.where(squared < MOST_SQUARED).select("vec_id", F.struct("label", scaled.alias("vector")).alias("row"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max("row").alias("row")).select("vec_id", "row.*")


def build_index(rows: DataFrame, width: int) -> DataFrame:
    """``scaled_rows`` in blocks of rows with mostly one label, each encoded."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids, labels, lists = batch.slice(at, BLOCK_ROWS).columns
                vectors = _matrix(lists, width)
                parts = [ids.to_numpy(), labels.cast(pa.int64()).to_numpy(), vectors.astype(np.int32), *encode(vectors)]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                                 names=[c.split()[0] for c in _INDEX.split(", ")])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(tasks, "label", "vec_id").sortWithinPartitions("label", "vec_id")
    return stored(placed.mapInArrow(build, _INDEX), "vector-index")


def _best(ids, scores, lowest, highest, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores within the range, ties by smaller id."""
    inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
    return inside[np.lexsort((ids[inside], -scores[inside]))[:most]]


def search(requests: DataFrame, index: DataFrame, width: int, same_label: bool, most: int) -> DataFrame:
    """For each wanted range of each anchor, the ``most`` best rows of the index within it.

    ``requests`` has anchor_id, label, vector and wanted, an array of (positive_id, positive_score, lowest,
    highest). Only rows with the anchor's label, or only those with another one, are looked at.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked = batch.column(0)[row].values
                anchor_ids, anchor_labels, wanted = (asked.field(i) for i in (0, 1, 3))
                anchors = _matrix(asked.field(2), width)
                raw = [batch.column(i)[row].as_buffer() for i in range(1, 8)]
                ids, labels, centre, alignments, rests = (
                    np.frombuffer(raw[i], t) for i, t in ((0, np.int64), (1, np.int64), (3, np.float64), (5, np.float64), (6, np.float64)))
                vectors = np.frombuffer(raw[2], np.int32).reshape(len(ids), width)
                codes = np.frombuffer(raw[4], np.uint64).reshape(len(ids), -1)
                low, high = score_intervals(anchors, centre, codes, alignments, rests)
                out = []
                for i, (anchor_id, label) in enumerate(zip(anchor_ids.to_pylist(), anchor_labels.to_pylist())):
                    fit = (labels == label) & (ids != anchor_id) if same_label else labels != label
                    for want in wanted[i].as_py():
                        near = fit & (high[i] >= want["lowest"]) & (low[i] <= want["highest"])
                        sure = low[i][near & (low[i] >= want["lowest"]) & (high[i] <= want["highest"])]
                        if len(sure) > most:
                            near &= high[i] >= np.partition(sure, len(sure) - most)[len(sure) - most]
                        chosen = np.flatnonzero(near)
                        scores = vectors[chosen].astype(np.int64) @ anchors[i]
                        for k in _best(ids[chosen], scores, want["lowest"], want["highest"], most):
                            out.append((anchor_id, want["positive_id"], want["positive_score"], int(ids[chosen[k]]), int(scores[k])))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                     names=[c.split()[0] for c in _FOUND.split(", ")])

    groups = max(1, math.ceil(requests.count() / BLOCK_ANCHORS))
    asked = requests.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).alias("g")).agg(
        F.collect_list(F.struct("anchor_id", F.col("label").cast("long"), "vector", "wanted")).alias("asked"))
    found = asked.select("asked").crossJoin(index).mapInArrow(find, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``embeddings`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id. An anchor's
    positives are its ``positives`` best other rows of the same label. Its negatives for each of them are the
    ``negatives`` best rows of other labels that score between ``least`` and ``most`` percent of the positive.
    Ties go to the smaller vec_id. Anchors without positives, and positives without negatives, have no rows.

    Rows with a null id, label, vector or component take no part, nor do those with a component that is not
    finite or with a length above 700,000. Of rows that repeat a vec_id, the one with the greatest label and then vector
    counts. Shorter vectors are filled up with zeros. Other columns are ignored.
    """
    rows = stored(scaled_rows(embeddings), "scaled-vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(64, 1 << (longest - 1).bit_length())
    index = build_index(rows, width)
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    ends = F.lit(-(1 << 62)).alias("lowest"), F.lit(1 << 62).alias("highest")
    none = F.lit(None).cast("long")
    first = anchors.withColumn("wanted", F.array(F.struct(none.alias("positive_id"), none.alias("positive_score"), *ends)))
    best = stored(search(first, index, width, True, positives), "positives")

    score = F.col("score")
    lowest = F.expr(f"-((-{least} * score - pmod(-{least} * score, 100)) div 100)")
    highest = F.expr(f"({most} * score - pmod({most} * score, 100)) div 100")
    ranges = best.select("anchor_id", F.struct(
        F.col("vec_id").alias("positive_id"), score.alias("positive_score"), lowest.alias("lowest"), highest.alias("highest")).alias("want"))
    ranges = ranges.where("want.lowest <= want.highest").groupBy("anchor_id").agg(F.collect_list("want").alias("wanted"))
    found = search(anchors.join(ranges, "anchor_id"), index, width, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
