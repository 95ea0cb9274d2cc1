"""Find benchmark passages in training documents.

Text is compared as runs of 13 normalised words. The benchmark's runs are a
small set, so they are broadcast once their number has been counted; beyond
``MOST_BROADCAST`` runs the same joins shuffle instead.

Testing every run of every document would hash each word 13 times. Instead each
document is cut into blocks of seven words: a run of 13 covers one whole block
wherever it begins. Only around blocks that occur in the benchmark are the runs
themselves compared, word by word. Everything is DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 13
MOST_BROADCAST = 2_000_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SEPARATORS), lambda w: w != "")


def normal_words(text: Column) -> Column:
    """Runs of digits, letters a-z (A-Z lowered) and characters beyond ASCII."""
    return F.transform(_words(text), lambda w: F.translate(w, ascii_uppercase, ascii_lowercase))


def _runs(words: Column, size: Column | int, step: int = 1) -> Column:
    """(start, words) of each run of ``size`` words whose start is a multiple of ``step``."""
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, size).alias("run")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, run) of all windows of the items; a shorter item is one window, one without words none."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    size = F.least(F.lit(window), F.size("words"))
    some = words.where(F.size("words") > 0)
    return some.select("item_id", F.explode(_runs(F.col("words"), size)["run"]).alias("run")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, end, item_id) of each benchmark window in ``docs``, in word positions, end exclusive."""
    windows = benchmark_windows(benchmark, window)
    found = windows.agg(F.count(F.lit(1)), F.collect_set(F.size("run"))).first()  # at most ``window`` sizes
    count, sizes = found[0], sorted(found[1]) or [window]
    small = F.broadcast if count <= MOST_BROADCAST else (lambda df: df)
    # A window of at least 2 * block - 1 words covers a whole block.
    block = (sizes[0] + 1) // 2
    anchors = windows.select(F.explode(F.transform(_runs(F.col("run"), block), lambda r: F.xxhash64(r["run"]))).alias("anchor"))
    blocks = docs.select("doc_id", normal_words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode(F.transform(_runs(F.col("words"), block, block), lambda r: F.xxhash64(r["run"])))
        .alias("number", "anchor"))
    near = blocks.join(small(anchors.distinct()), "anchor", "left_semi")
    at = F.col("number") * block

    def around(size: int) -> Column:
        first = F.greatest(F.lit(0), at + (block - size))
        last = F.least(at, F.size("words") - size)
        starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, size).alias("run")))

    candidates = near.select("doc_id", F.explode(F.concat(*[around(s) for s in sizes])).alias("r")).select("doc_id", "r.*")
    return candidates.join(small(windows), "run").select(
        "doc_id", "start", (F.col("start") + F.size("run")).alias("end"), "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, least_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: how many of its words lie in benchmark windows, and of which items.

    Columns: doc_id, n_words, n_hit, n_items, item_ids (ascending as text), contaminated (words are hit, and
    at least ``least_share`` of them). Null and empty texts have no words; null item texts no windows; rows
    with one doc_id are judged together, so repeated rows get the same answer; an empty benchmark hits
    nothing. Other columns are ignored.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    hits = benchmark_hits(docs, benchmark, window).withColumn(
        "new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", reached)))
    per_doc = hits.groupBy(F.col("doc_id").alias("hit_doc")).agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    counted = docs.select("doc_id", F.greatest(F.size(_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    share = n_hit / F.when(F.col("n_words") > 0, F.col("n_words"))
    return counted.join(per_doc, F.col("doc_id").eqNullSafe(F.col("hit_doc")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"), ids.alias("item_ids"),
        ((n_hit > 0) & (F.coalesce(share, F.lit(0.0)) >= least_share)).alias("contaminated"))
