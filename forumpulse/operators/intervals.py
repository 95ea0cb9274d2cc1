"""Confidence intervals for shares of comments, where comments of one thread are alike.

Whole threads are drawn again and again: in each of ``DRAWS`` draws a thread counts a Poisson-distributed number of
times. That number follows from a hash of thread and draw, so all groups see the same draws, and partitioning
changes nothing. Everything takes one pass over sums per group and thread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date, is_state

DRAWS = 2000
_CHUNK = 1000
_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_SUMS = "report STRING, group_value STRING, draw INT, rows DOUBLE, positive DOUBLE, negative DOUBLE"


def times_drawn(threads: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each thread (a 64-bit hash) counts in each draw: Poisson numbers with mean 1."""
    x = threads[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_UP_TO, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, side="right").astype(np.float64)


def group_threads(flags: DataFrame) -> DataFrame:
    """(report, group_value, link_id, rows, positive, negative) for the reports by day, state and both scores."""
    groups = F.array(*[F.struct(F.lit(name).alias("report"), value.alias("group_value")) for name, value in (
        ("day", epoch_to_date("timestamp").cast("string")), ("state", F.when(is_state("author_flair_text") == 1, F.col("author_flair_text"))),
        ("comment_score", F.col("c_score").cast("string")), ("submission_score", F.col("s_score").cast("string")))])
    rows = flags.select("link_id", "p_test", "n_test", F.inline(groups)).where("report != 'state' OR group_value IS NOT NULL")
    return rows.groupBy("report", "group_value", "link_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p_test").alias("positive"), F.sum("n_test").alias("negative"))


def share_intervals(flags: DataFrame, level: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """(report, group_value, rows, threads, posprob, pos_low, pos_high, negprob, neg_low, neg_high).

    The bounds hold the middle ``level`` of the drawn shares; a group of one thread has none.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part = batch.slice(at, _CHUNK)
                names, values = part.column("report").to_pylist(), part.column("group_value").to_pylist()
                counts = np.stack([part.column(c).to_numpy() for c in ("rows", "positive", "negative")], axis=1).astype(np.float64)
                times = times_drawn(part.column("thread").to_numpy().view(np.uint64), draws)
                edges = [0, *[i for i in range(1, len(part)) if (names[i], values[i]) != (names[i - 1], values[i - 1])], len(part)]
                sums = np.concatenate([times[a:b].T @ counts[a:b] for a, b in zip(edges, edges[1:])])
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[a] for a in edges[:-1]]).take(pa.array(np.repeat(np.arange(len(edges) - 1), draws))),
                    pa.array([values[a] for a in edges[:-1]], pa.string()).take(pa.array(np.repeat(np.arange(len(edges) - 1), draws))),
                    pa.array(np.tile(np.arange(draws, dtype=np.int32), len(edges) - 1)), *[pa.array(sums[:, i]) for i in range(3)],
                ], names=[c.split()[0] for c in _SUMS.split(", ")])

    cells = group_threads(flags)
    # A group may hold most threads, so its threads are spread; neighbours in a task mostly share a group.
    tasks = int(flags.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cells.withColumn("thread", F.xxhash64("link_id")).repartitionByRange(tasks, "report", "group_value", "thread")
    placed = placed.sortWithinPartitions("report", "group_value")
    drawn = placed.select("report", "group_value", "thread", "rows", "positive", "negative").mapInArrow(draw, _SUMS)
    sums = drawn.groupBy("report", "group_value", "draw").agg(*[F.sum(c).alias(c) for c in ("rows", "positive", "negative")])
    ends = [(1 - level) / 2, (1 + level) / 2]
    bounds = sums.where("rows > 0").groupBy(F.col("report").alias("r"), F.col("group_value").alias("g")).agg(*[
        F.percentile_approx(F.col(c) / F.col("rows"), ends, 10 * draws).alias(c) for c in ("positive", "negative")])
    totals = cells.groupBy("report", "group_value").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("threads"), (F.sum("positive") / F.sum("rows")).alias("posprob"),
        (F.sum("negative") / F.sum("rows")).alias("negprob"))

    def bound(column: str, end: int, name: str):
        return F.when(F.col("threads") > 1, F.col(column)[end]).alias(name)

    joined = totals.join(bounds, (F.col("report") == F.col("r")) & F.col("group_value").eqNullSafe(F.col("g")), "left")
    return joined.select(
        "report", "group_value", "rows", "threads", "posprob", bound("positive", 0, "pos_low"), bound("positive", 1, "pos_high"),
        "negprob", bound("negative", 0, "neg_low"), bound("negative", 1, "neg_high"))
