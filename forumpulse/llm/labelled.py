"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label, place) of at most ``most`` documents with a 0/1 label, chosen and ordered by a hash of the id.

    An id with both labels takes no part; one label given several times counts once.
    The chosen ids are few by their bound, so they are broadcast and no text is shuffled to find them.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    agreed = known.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other")
    chosen = agreed.select("doc_id", F.col("label").cast("double"), F.xxhash64("doc_id").alias("place"))
    chosen = chosen.orderBy("place", "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
