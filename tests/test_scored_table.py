"""The stored table of scored comments: runs in any order, division or repetition give the same table."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import drivers as dr
from forumpulse.operators import scored_table as st
from forumpulse.operators import training as tr
from forumpulse.operators import vocabulary as vc
from forumpulse.plans import queries as q
from forumpulse.plans import scoring as sc
from forumpulse.sources.tables import ForumTables

COMMENTS = "id string, body string, created_utc long, author_flair_text string, link_id string, score long, retrieved_utc long"
# (id, body, thread, time of the crawl): newer crawls, equal times with other texts, texts that stop to qualify.
CRAWLS = [
    ("a", "good", "t3_x", 1), ("a", "bad", "t3_x", 2), ("b", "good", "t3_x", 5), ("b", "good /s", "t3_x", 6), ("c", "bad", "t3_x", 3),
    ("c", "good", "t3_x", 3), ("c", None, "t3_x", 3), ("d", "good", "t3_gone", 1), ("e", "good", "t3_gone", 1), ("e", "good", "t3_x", 1),
    ("f", None, "t3_x", 4), ("f", "bad", "t3_x", 3), ("g", "bad", None, 1), ("h", "&gt bad", "t3_x", 1), ("h", "bad", "t3_x", 0),
    ("a", "bad", "t3_x", 2), ("i", "same", "t3_x", 9), ("i", "same", "t3_x", 9),
]
EXPECTED = {("a", "bad", 2), ("c", "good", 3), ("e", "good", 1), ("i", "same", 9)}


@pytest.fixture(scope="module")
def models(spark):
    return tr.fixed_models(spark, vc.Vocabulary(("bad", "good", "same"), (9, 8, 7)))


def crawl(spark, rows):
    return spark.createDataFrame([(i, body, 100, None, link, 1, t) for i, body, link, t in rows], COMMENTS)


def test_any_division_and_order_gives_the_same_table(spark, models, tmp_path):
    threads = spark.createDataFrame([("x", "t", 1), ("x", "t", 2)], "id string, title string, score long")
    by_text = {r.body: r.pos_probability for r in models.score(
        spark.createDataFrame([(b, [b]) for b in ("bad", "good", "same")], "body string, grams array<string>"), ["body"]).collect()}
    want = {(i, by_text[body], t) for i, body, t in EXPECTED}
    divisions = [[CRAWLS], [CRAWLS[::2], CRAWLS[1::2]], [CRAWLS[9:], CRAWLS[:4], CRAWLS[4:9]], [CRAWLS[:9], CRAWLS[5:]]]
    for n, division in enumerate(divisions):
        table = st.ScoredTable(spark, f"{tmp_path}/{n}", lambda: models)
        assert table.current(threads).count() == 0
        for k, rows in enumerate(division):
            assert table.take(f"run {k}", crawl(spark, rows))
            assert not table.take(f"run {k}", crawl(spark, CRAWLS))
        found = table.current(threads).collect()
        assert len(found) == len(want) and {(r.cid, r.pos_probability, r.retrieved_utc) for r in found} == want


def test_a_run_that_failed_is_repeated(spark, models, tmp_path):
    threads = spark.createDataFrame([("x", "t", 1)], "id string, title string, score long")
    table = st.ScoredTable(spark, str(tmp_path), lambda: models)
    table.take("first", crawl(spark, CRAWLS[:9]))
    before = sorted(table.current(threads).collect())
    broken = crawl(spark, CRAWLS[9:]).withColumn("body", F.when(F.col("id") == "i", F.raise_error(F.lit("stopped"))).otherwise(F.col("body")))
    with pytest.raises(Exception, match="stopped"):
        table.take("second", broken)
    again = st.ScoredTable(spark, str(tmp_path), lambda: pytest.fail("the stored heads must be used"))
    assert sorted(again.current(threads).collect()) == before
    assert again.take("second", crawl(spark, CRAWLS[9:]))
    assert {r.cid for r in again.current(threads).collect()} == {i for i, _, _ in EXPECTED}


def test_contributions_sum_to_the_difference_of_log_odds(spark, data_root):
    t = ForumTables(spark, os.path.join(data_root, "sf0.001"))
    models = tr.train_without_validation(sc.labelled_grams(t.comments, t.labels))
    rows = models.score(sc.scoreable_rows(t.comments), ["timestamp", dr.term_indices().alias("terms")])
    sums = {(r.head, r.Date): r.total for r in dr.contributions(rows, models).groupBy("head", "Date").agg(F.sum("contribution").alias("total")).collect()}
    for head, p in (("positive", F.col("pos_probability")), ("negative", F.col("neg_probability"))):
        odds = rows.select(F.log(p / (1 - p)).alias("z"), F.to_date(F.timestamp_seconds(F.floor(F.col("timestamp") / 86400) * 86400)).alias("Date"))
        overall = odds.agg(F.avg("z")).first()[0]
        means = odds.groupBy("Date").agg(F.avg("z").alias("z")).collect()
        assert len(means) > 10
        for r in means:
            assert sums[head, r.Date] == pytest.approx(r.z - overall, abs=1e-9)


def test_drivers_of_no_comments(spark, models):
    rows = spark.createDataFrame([], "timestamp long, terms array<int>")
    assert dr.top_drivers(dr.contributions(rows, models)).collect() == []


def test_reports_take_a_fitted_vocabulary(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    vocabulary = vc.Vocabulary(("the",), (10,))
    assert q.sentiment_by_day(spark, folder, vocabulary).count() > 0
    scores = q.threshold_flags(spark, folder, vocabulary).select("pos_probability").distinct()
    assert scores.count() == 2
