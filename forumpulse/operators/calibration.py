"""Probabilities that mean what they say.

A head ranks comments well, but of those it gives 0.3 more or fewer than three in ten may be true cases. Isotonic
regression on labelled comments that the head was not trained on maps its probabilities to shares of true
cases, and keeps their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column of each head's probability, and the label that makes a comment a true case for it.
CASES = {"pos": 1, "neg": -1}


def fit_calibration(scored: DataFrame, label: str = "labeldjt") -> list[IsotonicRegressionModel]:
    """A calibration for each head from ``scored`` rows with both probabilities and their label; none without rows."""
    if scored.isEmpty():
        return []
    case = {head: F.col(label).eqNullSafe(value).cast("double").alias(f"{head}_case") for head, value in CASES.items()}
    rows = scored.select("pos_probability", "neg_probability", *case.values())
    return [IsotonicRegression(featuresCol=f"{head}_probability", labelCol=f"{head}_case", predictionCol=f"{head}_calibrated").fit(rows)
            for head in CASES]


def calibrated(scored: DataFrame, calibration: list[IsotonicRegressionModel]) -> DataFrame:
    """``scored`` with pos_calibrated and neg_calibrated; null if there was nothing to calibrate with."""
    for model in calibration:
        scored = model.transform(scored)
    missing = {f"{head}_calibrated": F.lit(None).cast("double") for head in CASES if not calibration}
    return scored.withColumns(missing) if missing else scored
