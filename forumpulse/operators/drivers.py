"""Which terms moved a day's scores away from the overall level.

A head's log-odds are a sum of term weights. So the difference between a day's mean log-odds and the overall
mean is a sum over terms, too: the weight times the difference of the shares of comments with the term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date
from forumpulse.operators.training import StanceModels, materialize

_ROWS = -1  # stands for the comment itself among its terms


def term_indices(features: str = "features"):
    """Indices of the vocabulary terms in a row's feature vector."""
    return F.unwrap_udt(features)["indices"]


def weight_table(models: StanceModels, spark) -> DataFrame:
    """(term_index, term, weights), the weight of each vocabulary term in both heads."""
    weights = zip(*(m.coefficients.toArray().tolist() for m in (models.positive, models.negative)))
    rows = [(i, term, *w) for i, (term, w) in enumerate(zip(models.vocabulary.terms, weights))]
    table = spark.createDataFrame(rows, "term_index INT, term STRING, positive DOUBLE, negative DOUBLE")
    heads = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).alias("weight")) for h in ("positive", "negative")])
    return table.select("term_index", "term", heads.alias("weights"))


def contributions(rows: DataFrame, models: StanceModels) -> DataFrame:
    """(head, Date, term, contribution) for every head, UTC date and vocabulary term.

    ``rows`` has timestamp and terms (indices), one row per scored comment. Rows without a time form the null date.
    The result has two rows per date and term, so days and vocabulary bound it, not the comments.
    """
    spark = rows.sparkSession
    seen = rows.select(epoch_to_date("timestamp").alias("Date"), F.explode(F.concat(F.array(F.lit(_ROWS)), "terms")).alias("term_index"))
    counts = materialize(seen.groupBy("Date", "term_index").agg(F.count(F.lit(1)).alias("n")))[0]
    dates = counts.where(F.col("term_index") == _ROWS).select(F.col("Date").alias("day"), F.col("n").alias("day_rows"))
    total = dates.agg(F.sum("day_rows")).first()[0] or 0
    overall = counts.groupBy("term_index").agg((F.sum("n") / F.lit(float(total or 1))).alias("overall"))
    terms = F.broadcast(weight_table(models, spark).join(overall, "term_index", "left"))  # at most the vocabulary
    every = dates.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(models.vocabulary) - 1))).alias("term_index")).join(terms, "term_index")
    found = counts.withColumnRenamed("term_index", "found_index")
    both = every.join(found, F.col("day").eqNullSafe(F.col("Date")) & (F.col("term_index") == F.col("found_index")), "left")
    change = F.coalesce("n", F.lit(0)) / F.col("day_rows") - F.coalesce("overall", F.lit(0.0))
    return both.select(F.col("day").alias("Date"), "term", change.alias("change"), F.inline("weights")).select(
        "head", "Date", "term", (F.col("weight") * F.col("change")).alias("contribution"))


def top_drivers(contributed: DataFrame, k: int = 20) -> DataFrame:
    """(head, Date, rank, term, contribution): the ``k`` terms that moved each date most, up or down."""
    rounded = contributed.withColumn("contribution", F.round("contribution", 9))
    order = Window.partitionBy("head", "Date").orderBy(F.desc(F.abs("contribution")), "term")
    return rounded.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "head", "Date", "rank", "term", "contribution")
