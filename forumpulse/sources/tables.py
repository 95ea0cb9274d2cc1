"""Readers for the three forum tables, with a required-column check.

Each reader selects exactly the columns the jobs use, so Parquet column
pruning applies from the first line, and fails early with the column's name
when a required column is missing or carries another type. Extra columns in
the files are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("score", T.LongType()),
])

SUBMISSIONS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.LongType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("Input_id", T.StringType()),
    T.StructField("labeldem", T.IntegerType()),
    T.StructField("labelgop", T.IntegerType()),
    T.StructField("labeldjt", T.IntegerType()),
])

# Table names inside a data folder, as ``<folder>/<name>.parquet``.
COMMENTS_TABLE = "comments"
SUBMISSIONS_TABLE = "submissions"
LABELS_TABLE = "comment_labels"


class SchemaMismatch(ValueError):
    """A required input column is missing or has the wrong type."""


def check_columns(df: DataFrame, required: T.StructType, table: str, keep_all: bool = False) -> DataFrame:
    """Return ``df`` restricted to the ``required`` columns (or whole, with ``keep_all``),
    or raise naming the bad column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in required.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: required column '{field.name}' is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column '{field.name}' has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if keep_all:
        return df
    return df.select(*[field.name for field in required.fields])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_comments(spark: SparkSession, path: str, keep_all: bool = False) -> DataFrame:
    """comments(id, body, created_utc, author_flair_text, link_id, score) from Parquet.

    With ``keep_all`` every stored column is kept (the six are still checked).
    """
    return check_columns(spark.read.parquet(path), COMMENTS_SCHEMA, "comments", keep_all)


def read_submissions(spark: SparkSession, path: str, keep_all: bool = False) -> DataFrame:
    """submissions(id, title, score) from Parquet; with ``keep_all`` every stored column."""
    return check_columns(spark.read.parquet(path), SUBMISSIONS_SCHEMA, "submissions", keep_all)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """comment_labels(Input_id, labeldem, labelgop, labeldjt) from Parquet."""
    return check_columns(spark.read.parquet(path), LABELS_SCHEMA, "comment_labels")


class ForumTables:
    """The three inputs of one data folder, read lazily and column-checked."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def comments(self) -> DataFrame:
        return read_comments(self.spark, table_path(self.folder, COMMENTS_TABLE))

    @property
    def comments_all_columns(self) -> DataFrame:
        return read_comments(self.spark, table_path(self.folder, COMMENTS_TABLE), keep_all=True)

    @property
    def submissions(self) -> DataFrame:
        return read_submissions(self.spark, table_path(self.folder, SUBMISSIONS_TABLE))

    @property
    def submissions_all_columns(self) -> DataFrame:
        return read_submissions(self.spark, table_path(self.folder, SUBMISSIONS_TABLE), keep_all=True)

    @property
    def labels(self) -> DataFrame:
        return read_labels(self.spark, table_path(self.folder, LABELS_TABLE))
