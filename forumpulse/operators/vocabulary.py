"""N-gram document frequencies and the classifier vocabulary.

The vocabulary is the set of terms found in at least ``min_df`` labelled
comments, ordered by document frequency (descending) then term (code point
order), cut after ``max_terms``. Like Spark ML's ``CountVectorizer``, the
fitted vocabulary is a bounded model artefact (at most ``max_terms`` entries),
so it is brought to the driver once and broadcast to every consumer.
Unlike ``CountVectorizer.fit`` its order is stable under repartitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MIN_DF = 10
# Same default cap as Spark ML's CountVectorizer (2^18 terms).
DEFAULT_MAX_TERMS = 1 << 18

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("term", T.StringType(), False),
    T.StructField("doc_freq", T.LongType(), False),
    T.StructField("term_index", T.IntegerType(), False),
])


class EmptyVocabulary(ValueError):
    """No term reaches the minimum document frequency."""


@dataclass(frozen=True)
class Vocabulary:
    """Ordered vocabulary: ``terms[i]`` has index ``i`` and ``doc_freqs[i]`` documents."""

    terms: tuple[str, ...]
    doc_freqs: tuple[int, ...]

    def __len__(self) -> int:
        return len(self.terms)

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(t, int(d), i) for i, (t, d) in enumerate(zip(self.terms, self.doc_freqs))]
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)


def document_frequency(docs: DataFrame, grams: str = "grams", min_df: int = 1) -> DataFrame:
    """(term, doc_freq): documents containing each term, counted once per document.

    The per-document ``array_distinct`` plus map-side partial aggregation keep
    even the most common terms cheap to shuffle.
    """
    terms = docs.select(F.explode(F.array_distinct(F.col(grams))).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return counted.where(F.col("doc_freq") >= F.lit(min_df)) if min_df > 1 else counted


def top_terms(candidates: DataFrame, max_terms: int) -> DataFrame:
    """The first ``max_terms`` candidates by (doc_freq descending, term ascending).

    An exact, distributed ranking: a range-partitioned sort, fixed in place by
    a checkpoint (or a persist when no checkpoint folder is set) so partition
    numbers stay stable, row counts per sorted partition turned into offsets
    (one row per partition), and a row number within each range partition.
    No task ever holds more than one range partition of candidates.
    """
    order = [F.desc("doc_freq"), F.asc("term")]
    part = "__part"
    placed = candidates.orderBy(*order).withColumn(part, F.spark_partition_id())
    if placed.sparkSession.sparkContext.getCheckpointDir():
        placed = placed.checkpoint(eager=True)
    else:
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        placed.count()
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(part, F.coalesce(before, F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy(part).orderBy(*order))
    ranked = placed.join(F.broadcast(offsets), part).withColumn("__rank", rank)
    return ranked.where(F.col("__rank") <= F.lit(max_terms)).select("term", "doc_freq")


def fit_vocabulary(
    docs: DataFrame,
    grams: str = "grams",
    min_df: int = DEFAULT_MIN_DF,
    max_terms: int = DEFAULT_MAX_TERMS,
) -> Vocabulary:
    """Fit the vocabulary over ``docs`` (one row per document, ``grams`` an array of terms)."""
    # The candidate table (terms at or above min_df) is read by several
    # actions below; keeping it avoids re-running the text job for each.
    candidates = document_frequency(docs, grams, min_df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = candidates.count()
        if n == 0:
            raise EmptyVocabulary(
                f"no term occurs in at least {min_df} documents; the vocabulary would be empty"
            )
        chosen = top_terms(candidates, max_terms) if n > max_terms else candidates
        ordered = chosen.orderBy(F.desc("doc_freq"), F.asc("term")).collect()
    finally:
        candidates.unpersist()
    return Vocabulary(tuple(r["term"] for r in ordered), tuple(r["doc_freq"] for r in ordered))


def vectorize(docs: DataFrame, vocabulary: DataFrame, key: str, grams: str = "grams") -> DataFrame:
    """(key, term_index, term) for every vocabulary term present in a document.

    The vocabulary side is bounded by the vocabulary cap and is broadcast.
    Documents without any known term give no row (an all-zero vector).
    """
    present = docs.select(F.col(key), F.explode(F.array_distinct(F.col(grams))).alias("term"))
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return present.join(vocab, "term").select(key, "term_index", "term")


def approx_distinct_ngrams(docs_with_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(n, distinct_grams): HyperLogLog++ estimate of distinct grams per order n.

    ``docs_with_orders`` has array columns ``g1``, ``g2``, ``g3``. Every
    order has a row, 0 where no gram of it occurs.
    """
    def numbered(n: int) -> Column:
        return F.transform(F.array_distinct(f"g{n}"), lambda x: F.struct(F.lit(n).alias("n"), x.alias("gram")))

    grams = docs_with_orders.select(F.inline(F.concat(*[numbered(n) for n in (1, 2, 3)])))
    counts = grams.groupBy("n").agg(F.approx_count_distinct("gram", rsd).cast("double").alias("distinct_grams"))
    none = docs_with_orders.sparkSession.range(1, 4).select(F.col("id").cast("int").alias("n"), F.lit(0.0).alias("distinct_grams"))
    return counts.unionByName(none).groupBy("n").agg(F.max("distinct_grams").alias("distinct_grams"))
