"""A stored table of scored comments that grows with each crawl.

Every run takes the comments of one crawl, scores them where they are read, and stores them once.

A comment may be crawled many times. ``current`` chooses each comment's newest crawl among all runs. That choice
does not depend on the order of the runs, and works on narrow rows: comment text is only compared
where two crawls of one comment have the same time and different texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators import heads as hd
from forumpulse.operators import prepare as pp
from forumpulse.operators.model_store import keep_models
from forumpulse.operators.skew import find_hot_keys, salted_join, spread
from forumpulse.operators.stored_runs import StoredRuns
from forumpulse.operators.text_jobs import add_grams
from forumpulse.operators.training import StanceModels, materialize

_ROWS = ("cid STRING, raw_link STRING, link_id STRING, timestamp BIGINT, retrieved_utc BIGINT, body STRING, body_hash BIGINT, "
         "wanted BOOLEAN, pos_probability DOUBLE, neg_probability DOUBLE")
_PAYLOAD = ["link_id", "wanted", "pos_probability", "neg_probability"]


class ScoredTable:
    """The table at ``path``. ``make_models`` chooses the heads before the first run; they are stored with the table."""

    def __init__(self, spark: SparkSession, path: str, make_models):
        self.stored = StoredRuns(spark, path, _ROWS)
        self.models: StanceModels = keep_models(spark, f"{self.stored.path}/models", make_models)

    def take(self, name: str, comments: DataFrame) -> bool:
        """Score ``comments`` (all columns) as the run ``name``; False if that run is already complete."""
        return self.stored.add(name, lambda: self._scored(comments))

    def _scored(self, comments: DataFrame) -> DataFrame:
        body = F.col("body")
        wanted = body.isNotNull() & ~body.startswith(pp.QUOTE_MARK) & ~body.contains(pp.SARCASM_MARK)
        rows = pp.project_comments(comments.withColumn("raw_link", F.col("link_id")), ("raw_link", "retrieved_utc"))
        rows = rows.withColumns({"wanted": F.coalesce(wanted, F.lit(False)), "body_hash": F.when(body.isNotNull(), F.xxhash64(body))})
        return self.models.score(add_grams(spread(rows)), [x.split()[0] for x in _ROWS.split(", ")[:-2]])

    def newest(self) -> DataFrame:
        """Each comment id's newest crawl among all runs: cid, retrieved_utc, timestamp and what it was scored."""
        rows = self.stored.rows()
        narrow = ["retrieved_utc", "body_hash", "raw_link", "timestamp", *_PAYLOAD]
        chosen = materialize(rows.groupBy("cid").agg(
            F.max(F.struct(*narrow)).alias("newest"),
            F.max(F.struct("retrieved_utc", F.bitwise_not("body_hash").alias("turned"))).alias("other")))[0]
        # The greatest and the least hash of the newest time differ: only the texts can tell which crawl counts.
        unclear = F.coalesce(F.col("newest.body_hash") != F.bitwise_not("other.turned"), F.lit(False))
        clear = chosen.where(~unclear).select("cid", "newest.*")
        ids = chosen.where(unclear).select("cid")
        ids = F.broadcast(ids) if pp.fit_to_broadcast(ids, "cid") else ids
        order = ["retrieved_utc", "body", "raw_link", "timestamp", *_PAYLOAD]
        read = rows.join(ids, "cid", "left_semi").groupBy("cid").agg(F.max(F.struct(*order)).alias("newest")).select("cid", "newest.*")
        columns = ["cid", "retrieved_utc", "timestamp", *_PAYLOAD]
        return clear.select(columns).unionByName(read.select(columns))

    def current(self, submissions: DataFrame) -> DataFrame:
        """One flagged row for each comment whose newest crawl is scoreable and whose thread is in ``submissions``."""
        rows = materialize(self.newest().where("wanted").drop("wanted"))[0]
        threads = submissions.select(F.col("id").alias("thread")).distinct()
        hot = find_hot_keys(rows.select("link_id"), "link_id")
        joined = salted_join(rows, threads, "link_id", "thread", hot, salt_by=["cid"])
        return hd.threshold_flags(joined).select(
            "cid", "link_id", "timestamp", "retrieved_utc", "pos_probability", "neg_probability", "p_test", "n_test")
