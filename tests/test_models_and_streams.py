import glob
import os
import shutil
from collections import Counter

import pytest

from forumpulse.operators import heads as hd
from forumpulse.operators import training as tr
from forumpulse.operators.text_jobs import add_grams
from forumpulse.plans import scoring as sc
from forumpulse.sources.tables import ForumTables, SchemaMismatch, read_comments
from tests import brute


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up comments: 20 each of a positive, a negative and a neutral phrase.
    rows = []
    for i in range(20):
        rows.append((f"g{i}", "great plan", 1))
        rows.append((f"a{i}", "awful plan", -1))
        rows.append((f"s{i}", "some plan", 0))
    df = spark.createDataFrame(rows, "Input_id string, body string, labeldjt int")
    return add_grams(df)


def test_heads_learn_their_own_targets(spark, labelled):
    models = tr.train_without_validation(labelled)
    assert len(models.vocabulary) == 7
    scored = models.score(labelled, keep=["body", "labeldjt"]).collect()
    best_pos = max(scored, key=lambda r: r.pos_probability)
    best_neg = max(scored, key=lambda r: r.neg_probability)
    assert best_pos.body == "great plan" and best_neg.body == "awful plan"
    for head, label in (("positive", 1), ("negative", -1)):
        col = "pos_probability" if head == "positive" else "neg_probability"
        df = spark.createDataFrame([(getattr(r, col), int(r.labeldjt == label)) for r in scored], "s double, y int")
        auc, _, _ = hd.exact_auc(df, "s", "y")
        assert auc == pytest.approx(1.0)
    pos_w = dict((r.term, r.weight) for r in tr.head_weights(spark, models.vocabulary, models.positive).collect())
    neg_w = dict((r.term, r.weight) for r in tr.head_weights(spark, models.vocabulary, models.negative).collect())
    assert set(t for t in pos_w if t is not None) == set(models.vocabulary.terms)
    assert pos_w != neg_w


def test_cross_validation_reports_every_fold(spark, labelled):
    report = tr.cross_validated_training(labelled)
    assert report.train_rows + report.test_rows == 60
    by_head = {}
    for head, fold, train_rows, test_rows, _ in report.fold_metrics:
        assert train_rows + test_rows == report.train_rows
        by_head.setdefault(head, 0)
        by_head[head] += test_rows
    assert by_head == {"positive": report.train_rows, "negative": report.train_rows}


def test_fixed_head_scores_match_brute_force(spark, data_root):
    t = ForumTables(spark, os.path.join(data_root, "sf0.001"))
    vocab = sc.fit_stance_vocabulary(t.comments, t.labels)
    rows = sc.scoreable_rows(t.comments)
    got = Counter(
        (r.cid, round(r.pos_probability, 12), round(r.neg_probability, 12))
        for r in sc.score_fixed(rows, vocab).collect()
    )
    terms = set(vocab.terms)
    expected = Counter()
    for r in t.comments.collect():
        body = r.body
        if body is None or body.startswith("&gt") or "/s" in body:
            continue
        g = brute.grams(body)
        expected[(r.id, round(brute.fixed_probability("pos", g, terms), 12),
                  round(brute.fixed_probability("neg", g, terms), 12))] += 1
    assert got and got == expected


def test_scan_names_the_bad_column(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([("a", "b", "not a number", "f", "l", 1)],
                          "id string, body string, created_utc string, author_flair_text string, "
                          "link_id string, score bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="created_utc"):
        read_comments(spark, path)
