"""The vocabulary and the trained heads agree with Spark ML's own forms."""

import math
import os

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import functions as F

from forumpulse.operators import heads as hd
from forumpulse.operators import training as tr
from forumpulse.operators import vocabulary as vc
from forumpulse.plans import scoring as sc
from forumpulse.sources.tables import ForumTables


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    t = ForumTables(spark, os.path.join(data_root, "sf0.01"))
    return sc.labelled_grams(t.comments, t.labels).cache()


def test_vocabulary_ignores_partitioning(labelled):
    a = vc.fit_vocabulary(labelled.repartition(3))
    b = vc.fit_vocabulary(labelled.repartition(13))
    assert a == b and len(a) > 0


def test_vocabulary_terms_equal_count_vectorizer(labelled):
    ours = vc.fit_vocabulary(labelled)
    theirs = CountVectorizer(inputCol="grams", outputCol="f", minDF=10.0, binary=True).fit(labelled)
    assert set(ours.terms) == set(theirs.vocabulary)


def test_scores_are_sums_of_term_weights(spark, labelled):
    trained = tr.train_without_validation(labelled)
    fixed = tr.fixed_models(spark, trained.vocabulary)
    keyed = labelled.withColumn("k", F.monotonically_increasing_id()).cache()
    fixed_weights = hd.fixed_head_weights(trained.vocabulary.to_df(spark)).collect()
    assert fixed.positive.coefficients.toArray().tolist() == [r["w_pos"] for r in fixed_weights]
    for models in (trained, fixed):
        pos = tr.head_weights(spark, models.vocabulary, models.positive)
        neg = tr.head_weights(spark, models.vocabulary, models.negative)
        weights = pos.where("term IS NOT NULL").withColumnRenamed("weight", "p").join(
            neg.where("term IS NOT NULL").withColumnRenamed("weight", "n"), "term")
        terms = keyed.select("k", F.explode_outer(F.array_distinct("grams")).alias("term"))
        sums = terms.join(weights, "term", "left").groupBy("k").agg(F.coalesce(F.sum("p"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0.0)))
        want = {r[0]: [1 / (1 + math.exp(-m.intercept - z)) for m, z in zip((models.positive, models.negative), r[1:])] for r in sums.collect()}
        scored = models.score(keyed, keep=["k"]).collect()
        assert len(scored) == len(want)
        for r in scored:
            assert [r.pos_probability, r.neg_probability] == pytest.approx(want[r.k], abs=1e-9)
