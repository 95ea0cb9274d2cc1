"""From raw documents to packed training sequences.

``run`` applies the stages to the table ``documents`` of a folder. Each stage
takes what the one before has kept; all but the last return the columns of
``documents``. Between stages the rows are written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from forumpulse.llm.queries import table
from forumpulse.llm.storage import stored
from forumpulse.llm.token_ids import default_tokenizer


def _apart(docs: DataFrame) -> DataFrame:
    """(text, rest): all columns but the text in one, so that none clashes with those the stages add."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``_apart`` rows with a key of their own, since a doc_id may be null or shared."""
    return stored(_apart(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject. Each row is judged by its text alone; null texts stay."""
    weights = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    scored = toxicity.toxicity_scores(_apart(docs), weights)
    kept = F.col("text").isNull() | (F.col("score") < toxicity.THRESHOLD)
    return scored.where(kept).select("text", "rest.*").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, whether or not ids repeat."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"), key="doc_id")
    named = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "rest.doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = named.groupBy("component_id").agg(first).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("text", "rest.*").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages. Each row is judged by its text alone."""
    rows = _keyed(docs)
    judged = decontamination.contamination(rows.select(F.col("row_key").alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    gone = judged.where("contaminated").select(F.col("doc_id").alias("row_key"))
    return rows.join(gone, "row_key", "left_anti").select("text", "rest.*").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets masked."""
    masked = personal_data.masked_documents(docs, personal_data.fit_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
