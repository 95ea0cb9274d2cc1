"""Rows stored run by run, each run once.

A run writes its rows to a folder of their own, and a record that it is complete last. So a run that fails
leaves nothing that is read, and a run that is repeated finds its record and does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredRuns:
    """The runs stored at ``path``, with rows of the given schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def complete(self) -> dict[str, str]:
        """Name and folder of each complete run."""
        try:
            records = self.spark.read.schema("name STRING, folder STRING").json(f"{self.path}/complete")
        except AnalysisException:
            return {}
        return {r["name"]: r["folder"] for r in records.groupBy("name").agg(F.min("folder").alias("folder")).collect()}

    def add(self, name: str, make: Callable[[], DataFrame]) -> bool:
        """Store the rows that ``make`` returns as the run ``name``; False if that run is already complete."""
        if name in self.complete():
            return False
        folder = uuid.uuid4().hex
        make().write.option("compression", "zstd").parquet(f"{self.path}/rows/{folder}")
        record = self.spark.createDataFrame([(name, folder)], "name STRING, folder STRING")
        record.coalesce(1).write.mode("append").json(f"{self.path}/complete")
        return True

    def rows(self) -> DataFrame:
        """The rows of all complete runs."""
        folders = [f"{self.path}/rows/{f}" for f in self.complete().values()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
