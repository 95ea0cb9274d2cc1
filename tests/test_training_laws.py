"""Held-out accuracy and the row-count laws of the trained jobs, at the largest test scale."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import training as tr
from forumpulse.plans import queries as q
from forumpulse.plans import scoring as sc
from forumpulse.sources.tables import ForumTables


@pytest.fixture(scope="module")
def big(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def report(spark, big):
    t = ForumTables(spark, big)
    return tr.cross_validated_training(sc.labelled_grams(t.comments, t.labels))


def test_heads_beat_chance_on_held_out_rows(report):
    if report.train_rows + report.test_rows < 2000:
        pytest.skip("the accuracy law needs at least 2,000 labelled rows")
    for head in tr.HEADS:
        assert report.test_auc[head] > 0.6
        assert report.cv_auc[head] > 0.6


def test_folds_partition_the_training_rows(report):
    for head in tr.HEADS:
        rows = [m for m in report.fold_metrics if m[0] == head]
        assert sorted(m[1] for m in rows) == [0, 1, 2, 3, 4]
        assert sum(m[3] for m in rows) == report.train_rows
        assert all(m[2] + m[3] == report.train_rows for m in rows)


def test_head_weights_cover_the_vocabulary_and_differ(spark, report):
    pos = {r.term: r.weight for r in tr.head_weights(spark, report.models.vocabulary, report.models.positive).collect()}
    neg = {r.term: r.weight for r in tr.head_weights(spark, report.models.vocabulary, report.models.negative).collect()}
    assert set(pos) - {None} == set(report.models.vocabulary.terms)
    assert all(math.isfinite(w) for w in pos.values())
    assert pos != neg


def test_trained_scores_cover_the_same_rows_as_fixed_scores(spark, big, report):
    t = ForumTables(spark, big)
    trained = q.score_trained(t, report.models)
    fixed = sc.fixed_head_scores(t.comments, t.submissions, t.labels)
    assert Counter(map(tuple, trained.select("cid", "link_id").collect())) == \
        Counter(map(tuple, fixed.select("cid", "link_id").collect()))
    bounds = trained.agg(F.min("pos_probability"), F.max("pos_probability"),
                         F.min("neg_probability"), F.max("neg_probability")).first()
    assert 0.0 < bounds[0] <= bounds[1] < 1.0 and 0.0 < bounds[2] <= bounds[3] < 1.0


def test_sampled_days_stay_close_to_the_full_report(spark, big):
    full = {r.Date: (r.posprob, r.negprob) for r in q.sentiment_by_day(spark, big).collect()}
    for r in q.sampled_daily_sentiment(spark, big).collect():
        assert r.Date in full
        if r.comments >= 500:
            assert abs(r.posprob - full[r.Date][0]) <= 0.12
            assert abs(r.negprob - full[r.Date][1]) <= 0.12
