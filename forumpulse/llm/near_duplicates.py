"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Documents are alike if the sets of their word shingles have a Jaccard
similarity of at least ``similarity``. The steps:

1. Documents with one and the same set form a class; only the class goes on.
2. A sketch of 216 MinHash values per class is cut into 36 bands of 6. Classes
   that share a band are candidates; a pair at a similarity of 0.8 shares none
   with a chance of 2 in 100,000, a more similar one with far less.
3. Candidates are compared sketch batch by sketch batch. A pair is dropped once
   the posterior chance that it is similar enough falls below ``miss``.
4. What is left is verified on the full shingle sets.

A band shared by many classes never yields all its pairs. In two turns each
member is compared with one leader of the band. Then only members that are still
in another component than the leader are compared with the rest: pair by pair
where they are few, else in blocks that tasks share and that return links alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.components import connected_components
from forumpulse.llm.storage import stored
from forumpulse.llm.word_arrays import mix, text_slices, window_hashes, word_hashes

BANDS, ROWS = 36, 6
HASHES = BANDS * ROWS
BATCH = 36
SIMILARITY = 0.8
SHINGLE = 5
MISS = 1e-6
# Members outside the leader's component that are compared with a whole band pair by pair.
FEW = 8
_BLOCK, _REST_BLOCK = 256, 1024

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:HASHES] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_MASKS = (_SEEDS[HASHES:] >> np.uint64(32)).astype(np.uint32)[:, None]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a document's shingles; a shorter document is one shingle."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, cut to 16 bits."""
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        hashed = values[at: at + 2048] * _FACTORS
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        hashed ^= _MASKS
        np.minimum(low, hashed.min(axis=1), out=low)
    return (low * np.uint32(0x297A2D39) >> np.uint32(16)).astype("<u2")


def least_matches(similarity: float = SIMILARITY, miss: float = MISS) -> list[int]:
    """How many of the first n values must agree, for n = BATCH, 2 BATCH, ...

    With m of n agreeing and no prior preference, the similarity has a Beta(m + 1, n - m + 1) posterior. Its
    chance to reach ``similarity`` equals that of at most m successes in n + 1 trials.
    """
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """(row_key, doc_id, n_shingles, set_key, sketch); the last two are null without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, sketches = [], [], []
            for text in text_slices(batch.column("text")):
                words, bounds = word_hashes(text, lower=True)
                for i in range(len(text)):
                    own = shingle_set(words[bounds[i]: bounds[i + 1]], size)
                    counts.append(len(own))
                    keys.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    sketches.append(sketch(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(sketches, pa.binary())], names=["row_key", "doc_id", "n_shingles", "set_key", "sketch"])

    return docs.mapInArrow(run, "row_key long, doc_id long, n_shingles long, set_key binary, sketch binary")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for text in text_slices(batch.column("text")):
                words, bounds = word_hashes(text, lower=True)
                sets += [shingle_set(words[a:b], size).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select("row_key", "text").mapInArrow(run, "id long, shingles binary")


def _both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of each side as left and right."""
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(column).alias(name)), side)
    return pairs


def _kept(pairs: DataFrame, test) -> DataFrame:
    """The (a, b) whose left and right bytes pass ``test``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            good = [test(x.as_buffer(), y.as_buffer()) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _may_be_similar(similarity: float, miss: float):
    least = least_matches(similarity, miss)

    def test(x, y) -> bool:
        same, agreed = np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2"), 0
        for k, needed in enumerate(least):
            agreed += np.count_nonzero(same[k * BATCH: (k + 1) * BATCH])
            if agreed < needed:
                return False
        return True

    return test


def _are_similar(percent: int):
    def test(x, y) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = np.sort(np.concatenate([x, y]), kind="stable")
        shared = np.count_nonzero(both[1:] == both[:-1])
        return 100 * shared >= percent * (len(both) - shared)

    return test


def _bands() -> Column:
    """(number, band) of each band of a sketch."""
    keys = [F.xxhash64(F.lit(j), F.substring("sketch", 2 * ROWS * j + 1, 2 * ROWS)) for j in range(BANDS)]
    return F.posexplode(F.array(*keys)).alias("number", "band")


def _shared(members: DataFrame) -> DataFrame:
    """The members of bands that have at least two."""
    return members.join(members.groupBy("band").count().where("count > 1").select("band"), "band")


def _in_blocks(mixed: DataFrame, values: DataFrame, percent: int, similarity: float, miss: float) -> DataFrame:
    """Links (a, b) between the strangers of each band and all its members in other components.

    Strangers and members are dealt into blocks, and each pair of blocks is one group. A pair that shares
    several bands is compared in the first; two components that a block has linked are not compared again.
    """
    sizes = mixed.groupBy("band").agg(F.ceil(F.count_if("stranger") / _BLOCK).cast("int").alias("blocks"),
                                      F.ceil(F.count(F.lit(1)) / _REST_BLOCK).cast("int").alias("rest_blocks"))
    sized = mixed.join(sizes, "band")

    def dealt(rows: DataFrame, own: str, count: str, other: str, other_count: str, query: bool) -> DataFrame:
        return rows.select("number", "band", "id", "component", F.lit(query).alias("query"),
                           F.pmod(F.xxhash64("id"), F.col(count)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(other))

    rows = dealt(sized.where("stranger"), "block", "blocks", "rest_block", "rest_blocks", True).unionByName(
        dealt(sized, "rest_block", "rest_blocks", "block", "blocks", False))
    least, similar = np.array(least_matches(similarity, miss)), _are_similar(percent)

    def compare(group: pa.Table) -> pa.Table:
        query = group.column("query").to_numpy()
        number = group.column("number")[0].as_py()
        ids, component = group.column("id").to_pylist(), group.column("component").to_pylist()
        sketches = np.stack([np.frombuffer(x.as_buffer(), "<u2") for x in group.column("sketch")])
        sets = [x.as_buffer() for x in group.column("shingles")]
        rest = np.flatnonzero(~query)
        joined: dict[int, int] = {}

        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        links = []
        for q in np.flatnonzero(query):
            same = sketches[rest] == sketches[q]
            agreed = np.cumsum(same.reshape(len(rest), -1, BATCH).sum(axis=2), axis=1)
            first = same.reshape(len(rest), BANDS, ROWS).all(axis=2).argmax(axis=1)
            for r in rest[(first == number) & (agreed >= least).all(axis=1)]:
                a, b = root(component[q]), root(component[r])
                if a != b and similar(sets[q], sets[r]):
                    joined[a] = b
                    links.append((min(ids[q], ids[r]), max(ids[q], ids[r])))
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return rows.join(values, "id").groupBy("band", "block", "rest_block").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY, miss: float = MISS,
                    key: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that links of similar documents lead to; ``kept`` marks the
    document of that id. Words are split at ASCII white space and A-Z lowered. Null texts and texts without
    words have no shingles and stay alone. Repeated rows have one component; of rows that share even the
    doc_id all are kept. Different texts with one doc_id are compared like any others. A null doc_id stays
    alone. Other columns are ignored.

    ``key`` names a column of whole numbers that tells the rows of a stored ``docs`` apart. Without it the
    rows are stored once more with such a column.
    """
    rows = docs.select((F.col(key) if key else F.monotonically_increasing_id()).cast("long").alias("row_key"),
                       F.col("doc_id").cast("long"), "text")
    rows = rows if key else stored(rows, "keyed-documents")
    sets = stored(_sets(rows, shingle), "shingle-sets")
    named = sets.where("set_key is not null and doc_id is not null")
    classes = stored(named.groupBy("set_key").agg(F.min(F.struct("doc_id", "row_key", "sketch")).alias("first"))
                     .select("set_key", F.col("first.row_key").alias("id"), "first.doc_id", "first.sketch"), "classes")
    members = stored(_shared(classes.select("id", _bands())), "bands")
    full = stored(_full_sets(rows.join(members.select(F.col("id").alias("row_key")).distinct(), "row_key", "left_semi"), shingle), "full-sets")
    percent = round(100 * similarity)

    def verified(pairs: DataFrame) -> DataFrame:
        likely = stored(_kept(_both(pairs.distinct(), classes, "sketch"), _may_be_similar(similarity, miss)), "pairs")
        return _kept(_both(likely, full, "shingles"), _are_similar(percent))

    def mixed_bands(labels: DataFrame, turn: int) -> DataFrame:
        """Members of bands with several components, each with the band's leader of this turn."""
        of = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        leaders = of.groupBy("band").agg(
            # By id alone: a document leads in most of its bands, and few different pairs arise.
            F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "component")).alias("leader"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        stranger = F.col("component") != F.col("leader.component")
        return stored(of.join(leaders, "band").select(
            "number", "band", "id", "component", F.col("leader.id").alias("leader"), stranger.alias("stranger")), "mixed-bands")

    spark = docs.sparkSession
    links = spark.createDataFrame([], "a long, b long")
    labels = spark.createDataFrame([], "id long, component long")
    for turn in range(2):
        strangers = mixed_bands(labels, turn).where("stranger")
        pairs = strangers.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        links = links.unionByName(stored(verified(pairs), "links"))
        labels = connected_components(links)
    mixed = mixed_bands(labels, 2)
    strangers = mixed.where("stranger")
    count = strangers.groupBy("band").count()
    rest = mixed.select("band", F.col("id").alias("other"), F.col("component").alias("other_component"))
    pairs = (strangers.join(count.where(F.col("count") <= FEW), "band").join(rest, "band").where("component != other_component")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))
    crowded = mixed.join(count.where(F.col("count") > FEW).select("band"), "band")
    values = full.join(classes.select("id", "sketch"), "id")
    links = links.unionByName(verified(pairs)).unionByName(_in_blocks(crowded, values, percent, similarity, miss))
    labels = connected_components(links)

    # A component is named by its smallest doc_id; the links are between rows.
    lowest = labels.join(classes, "id").groupBy("component").agg(F.min("doc_id").alias("name"))
    names = classes.join(labels.join(lowest, "component"), "id", "left").select("set_key", F.coalesce("name", "doc_id").alias("component"))
    result = sets.select("doc_id", "n_shingles", "set_key").join(names, "set_key", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))
