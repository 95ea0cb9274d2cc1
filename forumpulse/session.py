"""Session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's ``spark.checkpoint.dir``.

    Model sets and stream state must survive the loss of any executor, so
    they go to the shared folder the cluster names for checkpoints, never to
    a machine-local temporary directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        found = spark.sparkContext.getCheckpointDir()
        base = found.rsplit("/", 1)[0] if found else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for model and stream state")
    return "/".join([base.rstrip("/"), "forumpulse", *parts])
