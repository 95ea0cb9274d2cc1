"""Jobs without a DuckDB statement, checked against brute force or their laws."""

import os

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import vocabulary as vc
from forumpulse.operators import reports as rp
from forumpulse.operators import text_jobs as tj
from forumpulse.plans import queries as q
from forumpulse.sources.tables import ForumTables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _utc_date(col):
    return F.date_from_unix_date(F.floor(F.col(col) / 86400).cast("int"))


def test_preview_is_the_first_rows_by_comment_id(spark, small):
    flags = q.threshold_flags(spark, small).collect()
    preview = q.preview_scored(spark, small).collect()
    expected_ids = sorted(r.cid for r in flags)[:20]
    assert [r.cid for r in preview] == expected_ids
    by_id = {}
    for r in flags:
        by_id.setdefault(r.cid, []).append(tuple(r))
    for r in preview:
        assert tuple(r) in by_id[r.cid]


def test_flagship_daily_report_covers_every_scored_day(spark, small):
    daily = q.daily_sentiment_entry(spark, small).collect()
    scored_days = {r.d for r in q.threshold_flags(spark, small).select(_utc_date("timestamp").alias("d")).distinct().collect()}
    assert {r.Date for r in daily} == scored_days
    assert all(0.0 <= r.posprob <= 1.0 and 0.0 <= r.negprob <= 1.0 for r in daily)


def test_end_to_end_reports_are_consistent(spark, small):
    reports = q.sentiment_end_to_end(spark, small).collect()
    names = {r.report for r in reports}
    assert names <= {"thread", "day", "state", "comment_score", "submission_score"}
    totals = {}
    weighted = {}
    for r in reports:
        totals[r.report] = totals.get(r.report, 0) + r.rows
        weighted[r.report] = weighted.get(r.report, 0.0) + r.rows * r.posprob
    non_state = [n for n in names if n != "state"]
    assert len({totals[n] for n in non_state}) == 1
    shares = {round(weighted[n] / totals[n], 9) for n in non_state}
    assert len(shares) == 1


def test_sql_over_views_matches_the_day_report(spark, small):
    via_sql = {r.Date: (r.posprob, r.negprob) for r in q.sql_over_views(spark, small).collect()}
    via_api = {r.Date: (r.posprob, r.negprob) for r in q.sentiment_by_day(spark, small).collect()}
    assert via_sql.keys() == via_api.keys()
    for day, (p, n) in via_api.items():
        assert via_sql[day] == pytest.approx((p, n), abs=1e-12)


def test_distinct_gram_estimate_within_five_percent(spark, small):
    approx = {r.n: r.distinct_grams for r in q.approx_distinct_ngrams(spark, small).collect()}
    docs = tj.add_grams_by_order(ForumTables(spark, small).comments.select("body"))
    for n in (1, 2, 3):
        exact = docs.select(F.explode(f"g{n}").alias("g")).distinct().count()
        assert abs(approx[n] - exact) <= 0.05 * exact


def test_quantiles_on_scored_rows(spark, small):
    flags = q.threshold_flags(spark, small).collect()
    n = len(flags)
    for r in q.probability_quantiles(spark, small).collect():
        col = [f.pos_probability if r.head == "positive" else f.neg_probability for f in flags]
        assert sum(1 for v in col if v < r.probability) <= (r.quantile + 0.01) * n
        assert sum(1 for v in col if v <= r.probability) >= (r.quantile - 0.01) * n


def test_estimates_and_sweeps_have_all_rows_without_input(spark):
    none = spark.createDataFrame([(["a"], [], [])], "g1 array<string>, g2 array<string>, g3 array<string>")
    assert [tuple(r) for r in vc.approx_distinct_ngrams(none).orderBy("n").collect()] == [(1, 1.0), (2, 0.0), (3, 0.0)]
    flags = spark.createDataFrame([], "pos_probability double, neg_probability double")
    rows = rp.threshold_sweep(flags).collect()
    assert len(rows) == 38 and all(r.flagged == 0 and r.share is None for r in rows)
