"""Linear stance heads and how comments are scored with them.

A head is a logistic model over binary term features: ``p = 1 / (1 + e^-z)``
with ``z = intercept + sum of the weights of the distinct vocabulary terms in
the comment``. Two kinds exist:

* **Trained heads** are Spark ML ``LogisticRegressionModel`` objects over a
  ``CountVectorizerModel``; scoring is ``model.transform``, a map-only step
  with the vocabulary broadcast inside the model.
* **Fixed stand-in heads** have weights derived from an MD5 of the term, so
  their scores are reproducible anywhere (used to check scoring and reports
  independently of any fit). ``fixed_models`` puts these weights into models of
  the same kind, so both are scored in the same way.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.scalars import salted_hash32

FIXED_INTERCEPT = -1.25
FIXED_WEIGHT_RANGE = 2001
FIXED_WEIGHT_OFFSET = 1000
FIXED_WEIGHT_SCALE = 8192.0
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fixed_weight(head: str, term: Column) -> Column:
    """Weight of ``term`` in the fixed ``head`` ('pos' or 'neg'): a multiple of 1/8192."""
    h = salted_hash32(head, term)
    return (F.pmod(h, F.lit(FIXED_WEIGHT_RANGE)) - F.lit(FIXED_WEIGHT_OFFSET)) / F.lit(FIXED_WEIGHT_SCALE)


def fixed_head_weights(vocabulary: DataFrame, key: str = "term") -> DataFrame:
    """(key, w_pos, w_neg) over the vocabulary for the fixed stand-in heads."""
    term = F.col("term")
    return vocabulary.select(
        key,
        fixed_weight("pos", term).alias("w_pos"),
        fixed_weight("neg", term).alias("w_neg"),
    )


def class_one_probability(vector_col: str | Column) -> Column:
    """Second element (class 1) of a two-class probability vector, as a double."""
    c = F.col(vector_col) if isinstance(vector_col, str) else vector_col
    return vector_to_array(c, "float64").getItem(1)


def threshold_flags(
    scored: DataFrame,
    positive_threshold: float = POSITIVE_THRESHOLD,
    negative_threshold: float = NEGATIVE_THRESHOLD,
) -> DataFrame:
    """Add p_test / n_test: 1 when the probability is strictly above its threshold."""
    return scored.withColumn(
        "p_test", (F.col("pos_probability") > F.lit(positive_threshold)).cast("int")
    ).withColumn("n_test", (F.col("neg_probability") > F.lit(negative_threshold)).cast("int"))


def exact_auc(scored: DataFrame, score: str, label: str) -> tuple[float | None, int, int]:
    """(auc, positives, negatives) with ties counted one half and no binning.

    ``label`` is a 0/1 column. Spark's binary metrics with ``numBins=0`` sort
    the distinct scores in a distributed way and integrate the exact ROC
    curve. ``auc`` is None when either class is absent.
    """
    counts = scored.agg(
        F.sum(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("n")
    ).first()
    positives = int(counts["pos"] or 0)
    negatives = int(counts["n"]) - positives
    if positives == 0 or negatives == 0:
        return None, positives, negatives
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(data)), positives, negatives
