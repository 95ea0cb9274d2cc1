"""Expose any stage's rows to SQL users under a name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` and run ``query`` over them; the plan stays lazy."""
    register_views(views)
    return spark.sql(query)
