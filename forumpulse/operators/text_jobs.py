"""Corpus-level text jobs over comment rows.

Each job is a projection (plus ``posexplode`` for the row-per-item forms), so
it is narrow: no shuffle, and every body is processed whole inside its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions import text as tx

_CLAUSES = "__clauses"
_CLEAN = "__clean"


def with_clean_text(df: DataFrame, body: str = "body", out: str = _CLEAN, steps=None) -> DataFrame:
    """Add ``out``: ``body`` after the cleaning steps, one projection per step.

    The guarded steps read their input several times (test, then replace or
    keep); a projection per step makes Spark compute each input once instead
    of repeating the whole chain inside every branch.
    """
    steps = steps or tx.CLEANING_STEPS
    current = body
    for step in steps:
        df = df.withColumn(out, step(current))
        current = out
    return df


def normalize_text(comments: DataFrame) -> DataFrame:
    """(id, text): lower-cased body with unified white space; null body gives ''."""
    return comments.select("id", tx.normalize_text("body").alias("text"))


def strip_markup(normalized: DataFrame) -> DataFrame:
    """(id, text) with Markdown marks and link targets removed."""
    steps = (tx.strip_markup_marks, tx.strip_link_targets)
    return with_clean_text(normalized, "text", "text", steps).select("id", "text")


def strip_urls(marked: DataFrame) -> DataFrame:
    """(id, text) with bare URLs removed."""
    return marked.select("id", tx.strip_urls("text").alias("text"))


def tokenize(comments: DataFrame) -> DataFrame:
    """(id, pos, token) for word and punctuation tokens of each body."""
    return with_clean_text(comments).select(
        "id", F.posexplode(tx.tokens(_CLEAN)).alias("pos", "token")
    )


def with_clauses(df: DataFrame, body: str = "body", out: str = _CLAUSES) -> DataFrame:
    """Add the clauses of ``body`` (after cleaning) as ``out``."""
    return with_clean_text(df, body).withColumn(out, tx.clauses(_CLEAN)).drop(_CLEAN)


def split_clauses(comments: DataFrame) -> DataFrame:
    """(id, clause_no, clause): non-empty clauses of each body, in order."""
    # For a plain posexplode Spark adds a filter on the clauses' number, which cleans every body again.
    return with_clauses(comments).select(
        "id", F.posexplode_outer(_CLAUSES).alias("clause_no", "clause")
    ).where(F.col("clause_no").isNotNull())


def ngram_rows(comments: DataFrame, n: int) -> DataFrame:
    """(id, pos, gram): every n-gram of each body, clause by clause."""
    return with_clauses(comments).select(
        "id", F.posexplode(tx.ngrams(_CLAUSES, n)).alias("pos", "gram")
    )


def add_grams(df: DataFrame, body: str = "body", out: str = "grams") -> DataFrame:
    """Add ``out``: unigrams, bigrams, then trigrams of ``body``.

    Clauses are computed once in their own projection and reused by all three
    orders (Spark does not inline an expensive expression used more than once).
    """
    return with_clauses(df, body).withColumn(out, tx.grams_from_clauses(_CLAUSES)).drop(_CLAUSES)


def add_grams_by_order(df: DataFrame, body: str = "body") -> DataFrame:
    """Add g1, g2, g3: the unigram, bigram and trigram lists of ``body``."""
    with_c = with_clauses(df, body)
    return (
        with_c.withColumn("g1", tx.ngrams(_CLAUSES, 1))
        .withColumn("g2", tx.ngrams(_CLAUSES, 2))
        .withColumn("g3", tx.ngrams(_CLAUSES, 3))
        .drop(_CLAUSES)
    )


def comment_ngrams(comments: DataFrame) -> DataFrame:
    """(id, grams) for every comments row, repeats included."""
    return add_grams(comments.select("id", "body")).select("id", "grams")
