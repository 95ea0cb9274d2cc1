"""Training the positive and negative stance heads.

Both heads are Spark ML logistic regressions (L2 penalty, intercept,
standardised features, 10 iterations) over binary n-gram features from a
``CountVectorizerModel`` built on the fitted vocabulary. The positive head
learns ``label = positive value`` and the negative head
``label = negative value``; every other code (neutral, unknown, null) is 0
for both.

Rows are split and folded by a hash of the comment id, so splits and folds
are repeatable and independent of partitioning. Training features are
persisted once and reused by all fits; logistic regression aggregates its
gradients with ``treeAggregate``, so no fit funnels data into one task.
Cross-validation is written out (rather than ``CrossValidator``) so that the
AUC of every fold is reported, not only the mean; independent fits run
concurrently as ``CrossValidator(parallelism=...)`` would run them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumpulse.operators import prepare as pp
from forumpulse.operators.heads import FIXED_INTERCEPT, class_one_probability, fixed_head_weights
from forumpulse.operators.vocabulary import DEFAULT_MAX_TERMS, DEFAULT_MIN_DF, Vocabulary, fit_vocabulary

HEADS = ("positive", "negative")


@dataclass
class TrainingSettings:
    label_col: str = "labeldjt"
    positive_value: int = 1
    negative_value: int = -1
    min_df: int = DEFAULT_MIN_DF
    max_terms: int = DEFAULT_MAX_TERMS
    max_iter: int = 10
    reg_params: tuple[float, ...] = (1.0,)
    folds: int = 5
    train_fraction: float = 0.8
    seed: int = pp.DEFAULT_SEED
    # Fits that run at once during cross-validation; raise it where one fit leaves cores idle.
    parallelism: int = 4
    target_tasks: int | None = None


@dataclass
class StanceModels:
    """A vocabulary and the two heads fitted on it; scoring is map-only."""

    vocabulary: Vocabulary
    features: CountVectorizerModel
    positive: LogisticRegressionModel
    negative: LogisticRegressionModel

    def score(self, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Add pos_probability / neg_probability to rows carrying a ``grams`` column."""
        keep = keep if keep is not None else [c for c in rows.columns if c != "grams"]
        return self.score_features(self.features.transform(rows), keep)

    def score_features(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """Like ``score``, for rows that already carry their ``features``."""
        scored = self.negative.transform(self.positive.transform(rows))
        return scored.select(
            *keep,
            class_one_probability("pos_prob").alias("pos_probability"),
            class_one_probability("neg_prob").alias("neg_probability"),
        )


@dataclass
class TrainingReport:
    """Per-head results of a cross-validated fit."""

    train_rows: int
    test_rows: int
    models: StanceModels | None = None
    cv_auc: dict[str, float | None] = field(default_factory=dict)
    test_auc: dict[str, float | None] = field(default_factory=dict)
    fold_metrics: list[tuple[str, int, int, int, float | None]] = field(default_factory=list)


def linear_model(spark: SparkSession, prefix: str, weights: np.ndarray, intercept: float) -> LogisticRegressionModel:
    """A logistic regression with known weights, which needs no fit."""
    made = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        f"linear-{prefix}", _py2java(spark.sparkContext, Vectors.dense(weights)), float(intercept))
    return (LogisticRegressionModel(made).setFeaturesCol("features").setRawPredictionCol(f"{prefix}_raw")
            .setProbabilityCol(f"{prefix}_prob").setPredictionCol(f"{prefix}_pred"))


def fixed_models(spark: SparkSession, vocabulary: Vocabulary) -> StanceModels:
    """The fixed stand-in heads over ``vocabulary``.

    All weights are multiples of 1/8192, so sums are exact in any order.
    """
    numbered = vocabulary.to_df(spark).select("term_index", "term")
    rows = fixed_head_weights(numbered, "term_index").collect()  # bounded by the vocabulary cap
    weights = np.zeros((2, len(vocabulary)))
    for row in rows:
        weights[:, row["term_index"]] = row["w_pos"], row["w_neg"]
    heads = [linear_model(spark, prefix, w, FIXED_INTERCEPT) for prefix, w in zip(("pos", "neg"), weights)]
    return StanceModels(vocabulary, feature_model(vocabulary), *heads)


def feature_model(vocabulary: Vocabulary) -> CountVectorizerModel:
    """Binary term-presence vectors over the vocabulary, in vocabulary order.

    ``from_vocabulary`` hands the terms to the JVM one by one, which takes longer than a fit when there are many.
    So they go as one text, unless a term holds the separator.
    """
    joined = "\n".join(vocabulary.terms)
    if not joined or joined.count("\n") != len(vocabulary) - 1:
        return CountVectorizerModel.from_vocabulary(list(vocabulary.terms), inputCol="grams", outputCol="features", binary=True)
    jvm = SparkSession.active()._jvm
    terms = jvm.java.util.regex.Pattern.compile("\n").split(joined, -1)
    model = CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms))
    return model.setInputCol("grams").setOutputCol("features").setBinary(True)


def estimator(head: str, settings: TrainingSettings, reg_param: float | None = None) -> LogisticRegression:
    """The logistic regression of one head, with its own output column names."""
    prefix = "pos" if head == "positive" else "neg"
    return LogisticRegression(
        featuresCol="features",
        labelCol=head,
        maxIter=settings.max_iter,
        regParam=settings.reg_params[0] if reg_param is None else reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        rawPredictionCol=f"{prefix}_raw",
        probabilityCol=f"{prefix}_prob",
        predictionCol=f"{prefix}_pred",
    )


def evaluator(head: str) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve of one head."""
    prefix = "pos" if head == "positive" else "neg"
    # numBins=0: the exact ROC curve over all distinct scores, no down-sampling.
    return BinaryClassificationEvaluator(
        rawPredictionCol=f"{prefix}_raw", labelCol=head, metricName="areaUnderROC", numBins=0
    )


def targets(settings: TrainingSettings) -> list[Column]:
    """The 0/1 target of each head (as doubles)."""
    label = F.col(settings.label_col)
    values = {"positive": settings.positive_value, "negative": settings.negative_value}
    return [F.coalesce((label == value).cast("double"), F.lit(0.0)).alias(head) for head, value in values.items()]


def training_table(labelled: DataFrame, settings: TrainingSettings, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows with grams plus 0/1 targets (as doubles), ``in_train`` and ``fold``, and the columns ``keep``."""
    return labelled.select(
        "Input_id",
        "grams",
        *targets(settings),
        pp.train_flag("Input_id", settings.train_fraction, settings.seed).alias("in_train"),
        pp.fold_of("Input_id", settings.folds, settings.seed).alias("fold"),
        *keep,
    )


def persist_once(df: DataFrame) -> tuple[DataFrame, bool]:
    """Persist ``df`` unless the caller already did; returns it and whether to release it."""
    if df.is_cached:
        return df, False
    return df.persist(StorageLevel.MEMORY_AND_DISK), True


def materialize(table: DataFrame) -> tuple[DataFrame, bool]:
    """Cut the lineage of a table that many fits will read.

    With a checkpoint folder configured (a shared folder on a cluster) the
    table is written there by ``checkpoint()``, so a lost executor costs a
    re-read, not a re-run of the text job; otherwise it is persisted in memory
    and on local disk. Returns the table and whether it must be unpersisted.
    """
    if table.sparkSession.sparkContext.getCheckpointDir():
        return table.checkpoint(eager=True), False
    return table.persist(StorageLevel.MEMORY_AND_DISK), True


def _class_counts(rows: DataFrame, by: str) -> dict:
    """{group: (rows, positives per head)} in one aggregation."""
    out = {}
    for r in rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(h).alias(h) for h in HEADS]
    ).collect():
        out[r[by]] = (int(r["n"]), {h: int(r[h] or 0) for h in HEADS})
    return out


def _evaluable(counts, head: str) -> bool:
    """True when a group holds both classes of the head's target."""
    return counts is not None and 0 < counts[1][head] < counts[0]


def fit_heads(features: DataFrame, vocabulary: Vocabulary, settings: TrainingSettings) -> StanceModels:
    """Fit both heads once on all of ``features`` (no cross-validation), concurrently."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        pos = pool.submit(estimator("positive", settings).fit, features)
        neg = pool.submit(estimator("negative", settings).fit, features)
        return StanceModels(vocabulary, feature_model(vocabulary), pos.result(), neg.result())


def train_without_validation(labelled: DataFrame, settings: TrainingSettings | None = None) -> StanceModels:
    """Vocabulary and both heads fitted on every labelled row."""
    s = settings or TrainingSettings()
    labelled, release = persist_once(labelled)
    try:
        vocab = fit_vocabulary(labelled, "grams", s.min_df, s.max_terms)
        table = feature_model(vocab).transform(training_table(labelled, s))
        table = table.select("features", "positive", "negative").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_heads(table, vocab, s)
        finally:
            table.unpersist()
    finally:
        if release:
            labelled.unpersist()


def train_topics(labelled: DataFrame, label_cols: dict[str, str], settings: TrainingSettings | None = None) -> dict[str, StanceModels]:
    """Both heads for each topic of ``label_cols`` (topic: label column), over one shared vocabulary."""
    s = settings or TrainingSettings()
    labelled, release = persist_once(labelled)
    try:
        vocab = fit_vocabulary(labelled, "grams", s.min_df, s.max_terms)
        table = feature_model(vocab).transform(labelled).select("features", *label_cols.values()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return {topic: fit_heads(table.select("features", *targets(replace(s, label_col=column))), vocab, s)
                    for topic, column in label_cols.items()}
        finally:
            table.unpersist()
    finally:
        if release:
            labelled.unpersist()


def scores_by_other_folds(labelled: DataFrame, settings: TrainingSettings | None = None) -> DataFrame:
    """Each labelled row's Input_id, body, label and probabilities from heads that learnt from other comments only.

    The comment ids are dealt to folds, and each fold is scored by heads fitted on all the others. The
    vocabulary, which no label enters, comes from all rows. Ids must fall into two folds at least.
    """
    s = settings or TrainingSettings()
    labelled = materialize(labelled)[0]
    vocab = fit_vocabulary(labelled, "grams", s.min_df, s.max_terms)
    kept = ["Input_id", "body", s.label_col]
    table = feature_model(vocab).transform(training_table(labelled, s, tuple(kept[1:])))
    table = materialize(table.select(*kept, "features", *HEADS, "fold"))[0]

    def score(fold: int) -> DataFrame:
        models = fit_heads(table.where(F.col("fold") != fold).select("features", *HEADS), vocab, s)
        return models.score_features(table.where(F.col("fold") == fold), kept)

    with ThreadPoolExecutor(max_workers=max(1, s.parallelism // 2)) as pool:
        return reduce(DataFrame.unionByName, pool.map(score, range(s.folds)))


def cross_validated_training(labelled: DataFrame, settings: TrainingSettings | None = None) -> TrainingReport:
    """Vocabulary on all labelled rows; per head, k-fold selection over the grid on the
    training share, a refit of the best setting, and AUC on the held-out share.

    The fits are independent Spark jobs, so up to ``parallelism`` of them run at
    once (as ``CrossValidator(parallelism=...)`` does); with a one-point grid the
    refits need no selection and run alongside the folds.
    """
    s = settings or TrainingSettings()
    labelled, release = persist_once(labelled)
    try:
        vocab = fit_vocabulary(labelled, "grams", s.min_df, s.max_terms)
        table = feature_model(vocab).transform(training_table(labelled, s)).select(
            "Input_id", "features", "positive", "negative", "in_train", "fold"
        )
        table, cached = materialize(table)
        try:
            return _cross_validate(table, vocab, s)
        finally:
            if cached:
                table.unpersist()
    finally:
        if release:
            labelled.unpersist()


def _cross_validate(table: DataFrame, vocab: Vocabulary, s: TrainingSettings) -> TrainingReport:
    """Fold fits and refits over a materialised training table."""
    train = table.where("in_train")
    test = table.where("NOT in_train")
    sides = _class_counts(table, "in_train")
    n_train = sides.get(True, (0, {}))[0]
    n_test = sides.get(False, (0, {}))[0]
    folds = _class_counts(train, "fold")

    def fit(head: str, reg: float, rows: DataFrame) -> LogisticRegressionModel:
        return estimator(head, s, reg).fit(rows)

    def fold_auc(head: str, reg: float, fold: int) -> float | None:
        if not _evaluable(folds.get(fold), head):
            return None
        model = fit(head, reg, train.where(F.col("fold") != fold))
        return float(evaluator(head).evaluate(model.transform(train.where(F.col("fold") == fold))))

    report = TrainingReport(train_rows=n_train, test_rows=n_test)
    grid = list(s.reg_params)
    with ThreadPoolExecutor(max_workers=s.parallelism) as pool:
        fold_jobs = {
            (head, reg, fold): pool.submit(fold_auc, head, reg, fold)
            for head in HEADS for reg in grid for fold in range(s.folds)
        }
        early_refits = {head: pool.submit(fit, head, grid[0], train) for head in HEADS} if len(grid) == 1 else {}
        fold_aucs = {k: f.result() for k, f in fold_jobs.items()}
        best: dict[str, float] = {}
        for head in HEADS:
            means = {}
            for reg in grid:
                vals = [fold_aucs[(head, reg, f)] for f in range(s.folds) if fold_aucs[(head, reg, f)] is not None]
                means[reg] = sum(vals) / len(vals) if vals else None
            best[head] = max(grid, key=lambda r: -1.0 if means[r] is None else means[r])
            report.cv_auc[head] = means[best[head]]
            for fold in range(s.folds):
                test_n = folds.get(fold, (0, {}))[0]
                report.fold_metrics.append(
                    (head, fold, n_train - test_n, test_n, fold_aucs[(head, best[head], fold)])
                )
        refits = {h: early_refits[h] if h in early_refits else pool.submit(fit, h, best[h], train) for h in HEADS}
        models = {h: f.result() for h, f in refits.items()}
    for head in HEADS:
        evaluable = _evaluable(sides.get(False), head)
        report.test_auc[head] = (
            float(evaluator(head).evaluate(models[head].transform(test))) if evaluable else None
        )
    report.models = StanceModels(vocab, feature_model(vocab), models["positive"], models["negative"])
    return report


def head_weights(spark: SparkSession, vocabulary: Vocabulary, model: LogisticRegressionModel) -> DataFrame:
    """(term, weight) for every vocabulary term, plus (null, intercept).

    The coefficient vector has one entry per vocabulary term, so its size is
    bounded by the vocabulary cap.
    """
    coefs = model.coefficients.toArray().tolist()
    rows = list(zip(vocabulary.terms, coefs)) + [(None, float(model.intercept))]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
