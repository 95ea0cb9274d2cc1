"""Shared storage for intermediate tables and output files.

Everything that outlives one task goes under the folder the cluster names in
``spark.checkpoint.dir`` (or, where that is unset, the warehouse folder), which
the driver and all executors share.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path for one run's files that nothing else uses."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([base.rstrip("/"), "llm", kind, uuid.uuid4().hex])


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet and read again.

    Cuts the lineage: a lost executor costs a reread, never a recomputation,
    and every later use sees the same rows.
    """
    spark = df.sparkSession
    path = new_folder(spark, kind)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI, for tasks that write or read plain files."""
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)
