"""Words and phrases that gain, answered from stored daily summaries.

A summary holds, for one UTC day of one run, the number of comments and how many of them contain each term. Terms in
fewer than ``error`` of the day's comments are left out. That bounds a summary by the length of comments, not by
their number. Summaries add up: over any days and runs, a share is never too high, and too low by less than ``error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date
from forumpulse.operators.skew import spread
from forumpulse.operators.stored_runs import StoredRuns
from forumpulse.operators.text_jobs import add_grams

ERROR = 0.001
SMOOTHING = 0.01  # added to both shares, so that rare terms don't seem to grow without bound


def daily_terms(comments: DataFrame, error: float = ERROR) -> DataFrame:
    """(Date, term, comments): comments of each day that contain the term; the null term counts all of them.

    ``comments`` has created_utc and body. Rows without a time take no part; those without a body contain no term.
    """
    dated = comments.where("created_utc IS NOT NULL").select(epoch_to_date("created_utc").alias("Date"), "body")
    least = dated.groupBy("Date").agg((F.count(F.lit(1)) * F.lit(error)).alias("least"))
    itself = F.array(F.lit(None).cast("string"))
    terms = add_grams(spread(dated)).select("Date", F.explode(F.concat(itself, F.array_distinct("grams"))).alias("term"))
    counts = terms.groupBy("Date", "term").agg(F.count(F.lit(1)).alias("comments"))
    return counts.join(F.broadcast(least), "Date").where("comments >= least").select("Date", "term", "comments")  # one row per day


class TermSummaries:
    """The daily summaries stored at ``path``. All runs of one table should use the same ``error``."""

    def __init__(self, spark: SparkSession, path: str, error: float = ERROR):
        self.stored, self.error = StoredRuns(spark, path, "Date DATE, term STRING, comments BIGINT"), error

    def take(self, name: str, comments: DataFrame) -> bool:
        """Summarise ``comments`` as the run ``name``, late ones under their own day; False if that run is complete."""
        return self.stored.add(name, lambda: daily_terms(comments, self.error))

    def weekly(self, k: int = 20) -> DataFrame:
        """(week_start, rank, ...): the ``k`` terms that grew most against the week before, for each week from Monday."""
        week, n, none = F.trunc("Date", "week"), F.col("comments"), F.lit(0).cast("bigint")
        return _growth(self.stored.rows(), [(week, n, none), (F.date_add(week, 7), none, n)], "week_start", k)

    def between(self, earlier: tuple[str, str], later: tuple[str, str], k: int = 20) -> DataFrame:
        """(first_day, rank, ...): the ``k`` terms that grew most from one range of days to another.

        Ranges are (first day, last day), both included; they may overlap or have different lengths.
        """
        def inside(days: tuple[str, str]) -> Column:
            return F.when(F.col("Date").between(*[F.lit(d).cast("date") for d in days]), F.col("comments")).otherwise(0)

        return _growth(self.stored.rows(), [(F.lit(later[0]).cast("date"), inside(later), inside(earlier))], "first_day", k)


def _growth(summaries: DataFrame, sides: list[tuple[Column, Column, Column]], period: str, k: int) -> DataFrame:
    """The terms with the highest growth in each period, from (period, comments in it, comments before it) of each row."""
    dealt = F.array(*[F.struct(p.alias(period), now.alias("now"), before.alias("before")) for p, now, before in sides])
    sums = summaries.select("term", F.inline(dealt)).groupBy(period, "term").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    sums = sums.where("now > 0 OR before > 0")
    totals = sums.where("term IS NULL AND now > 0 AND before > 0").select(period, F.col("now").alias("all_now"), F.col("before").alias("all_before"))
    shares = sums.where("term IS NOT NULL").join(F.broadcast(totals), period).select(  # one row per period
        period, "term", (F.col("now") / F.col("all_now")).alias("share"), (F.col("before") / F.col("all_before")).alias("earlier_share"))
    grown = shares.withColumn("growth", (F.col("share") + SMOOTHING) / (F.col("earlier_share") + SMOOTHING))
    rank = F.row_number().over(Window.partitionBy(period).orderBy(F.desc("growth"), "term"))
    return grown.withColumn("rank", rank).where(F.col("rank") <= k).select(period, "rank", "term", "share", "earlier_share", "growth")
