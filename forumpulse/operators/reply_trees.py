"""Opinion in all replies below a comment, at any depth.

Every comment points to the one it answers. In each turn the pointers double their reach, and each comment adds
what those that now point to it have gathered, so a discussion of depth d takes about log2(d) turns. Replies
without replies of their own are summed up per parent at the start; only answered comments take part in the turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.skew import find_hot_keys, salted_join
from forumpulse.operators.training import materialize

_COUNTS = ["replies", "positive", "negative"]


def _summed(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias("id")).agg(*[F.sum(c).alias(c) for c in _COUNTS])


def parents(comments: DataFrame) -> DataFrame:
    """(id, parent) by each comment's newest crawl; null for comments that answer none."""
    newest = comments.groupBy("id").agg(F.max(F.struct("retrieved_utc", "parent_id")).alias("newest"))
    parent = F.col("newest.parent_id")
    return newest.select("id", F.when(parent.startswith("t1_"), F.expr("substring(newest.parent_id, 4)")).alias("parent"))


def _gathered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, counts of all comments below) and the ids of comments that answer each other in a circle.

    The counts are right only if there is no circle. The ids that pointers reach become fewer each turn, until
    none or only the circles are left.
    """
    answers = rows.where("parent IS NOT NULL")
    totals = materialize(_summed(answers, "parent"))[0]
    ways = materialize(answers.select("id", "parent").join(totals.select("id"), "id"))[0]
    reached = None
    while True:
        ends = ways.select(F.col("parent").alias("id")).distinct()
        left = ends.count()
        if left in (0, reached):
            return totals.join(rows.select("id"), "id", "left_semi"), ends
        reached = left
        arrived = _summed(ways.join(totals, "id"), "parent")
        totals = materialize(_summed(totals.unionByName(arrived.select(totals.columns)), "id"))[0]
        onward = ways.select(F.col("id").alias("via"), F.col("parent").alias("further"))
        longer = salted_join(ways, onward, "parent", "via", find_hot_keys(ways, "parent"), ["id"])
        ways = materialize(longer.select("id", F.col("further").alias("parent")))[0]


def reply_tree_sentiment(flags: DataFrame, comments: DataFrame) -> DataFrame:
    """(cid, replies, posprob, negprob) over the ``flags`` rows of all comments below each comment.

    ``comments`` has id, parent_id and retrieved_utc. A comment's own rows don't count. Comments that answer
    each other in a circle count as answering none. Comments without flagged rows still connect others.
    """
    own = flags.groupBy(F.col("cid").alias("id")).agg(
        F.count(F.lit(1)).alias("replies"), F.sum("p_test").alias("positive"), F.sum("n_test").alias("negative"))
    rows = materialize(parents(comments).join(own, "id", "left").fillna(0, _COUNTS))[0]
    totals, circles = _gathered(rows)
    if not circles.isEmpty():
        cut = rows.join(circles.withColumn("in_circle", F.lit(True)), "id", "left")
        cut = cut.withColumn("parent", F.when(F.col("in_circle").isNull(), F.col("parent"))).drop("in_circle")
        totals, _ = _gathered(materialize(cut)[0])
    return totals.where("replies > 0").select(
        F.col("id").alias("cid"), "replies",
        (F.col("positive") / F.col("replies")).alias("posprob"), (F.col("negative") / F.col("replies")).alias("negprob"))
