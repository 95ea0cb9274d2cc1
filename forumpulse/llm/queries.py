"""The operators applied to the tables of a data folder.

Each function takes (spark, folder) and returns one DataFrame with a row per
document, page or other unit, so that a run can be compared with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm import collocations, decontamination, language_model, near_duplicates, packing, personal_data, quality, repeated_passages, token_store, toxicity, warc
from forumpulse.llm.storage import new_folder
from forumpulse.llm.token_ids import default_tokenizer


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), default_tokenizer())


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and report each document as read back."""
    target = new_folder(spark, "tokens")
    files = token_store.write_tokens(table(spark, folder, "documents"), target, default_tokenizer())
    return token_store.read_tokens(spark, target, files, with_ids=False)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that makes it contaminated."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle=4, similarity=0.8)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of 50 words that an earlier document has."""
    left = repeated_passages.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    weights = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scored = toxicity.toxicity_scores(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether fixed and learnt quality rules keep it."""
    docs = table(spark, folder, "documents")
    return quality.quality(docs, quality.fit_quality(docs, table(spark, folder, "labels")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.fit_field(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.BASE_KINDS],
                        F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each page as read back."""
    target = new_folder(spark, "warc")
    names = warc.write_archives(table(spark, folder, "pages"), target)
    records = warc.read_archives(spark, target, names, payloads=False)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(substring_index({record}, ':', -1) AS bigint)")

    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's tokens are under a model of all documents."""
    return language_model.stupid_backoff(table(spark, folder, "documents"), default_tokenizer())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
