"""Steady periods and confidence intervals against plain versions, on rows made up here."""

import itertools
import math
import os

import numpy as np
import pytest

from forumpulse.operators import change_points as cp
from forumpulse.operators import intervals as iv
from forumpulse.plans import queries as q

FLAGS = "link_id string, timestamp long, author_flair_text string, c_score long, s_score long, p_test int, n_test int"


def every_division(rows, flagged):
    n, share = len(rows), flagged / rows
    noise = np.mean([(share[i + 1] - share[i]) ** 2 / (1 / rows[i] + 1 / rows[i + 1]) for i in range(n - 1)]) if n > 1 else 0
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = list(zip((0, *cuts), (*cuts, n)))
            error = sum((rows[a:b] * (share[a:b] - flagged[a:b].sum() / rows[a:b].sum()) ** 2).sum() for a, b in parts)
            found.append((error + 4 * math.log(n) * noise * (k + 1), k, cuts, [(a, b - 1) for a, b in parts]))
    least = min(f[0] for f in found)
    return min((f[1:] for f in found if f[0] <= least + 1e-9))[-1]


def test_periods_equal_the_best_of_all_divisions():
    r = np.random.default_rng(1)
    for _ in range(150):
        n = r.integers(1, 10)
        rows = r.integers(1, 60, n).astype(float)
        level = np.where(np.arange(n) < r.integers(0, n + 1), 0.2, r.choice([0.2, 0.8]))
        flagged = r.binomial(rows.astype(int), level).astype(float)
        assert cp.steady_periods(rows, flagged) == every_division(rows, flagged)
    assert cp.steady_periods(np.full(90, 7.0), np.full(90, 2.0)) == [(0, 89)]


def test_planted_shift_is_found_and_flat_series_have_none(spark):
    rows = [("t", 86400 * d + i, "Ohio" if i % 2 else "ohio", 1, 1, int(i % 10 < (2 if d < 12 else 7)), int(i % 4 == d % 2)) for d in range(30) for i in range(40)]
    rows.append(("t", None, "Ohio", 1, 1, 1, 1))
    found = {}
    for r in cp.opinion_periods(spark.createDataFrame(rows, FLAGS)).collect():
        found.setdefault((r.series, r.head), []).append((r.first_date.toordinal() - 719163, r.last_date.toordinal() - 719163, r.comments, round(r.share, 6)))
    assert sorted(found["all", "positive"]) == [(0, 11, 480, 0.2), (12, 29, 720, 0.7)]
    assert found["all", "negative"] == [(0, 29, 1200, 0.25)] and len(found) == 4
    assert cp.opinion_periods(spark.createDataFrame([], FLAGS)).collect() == []


def test_intervals_match_a_plain_resampling(spark):
    r = np.random.default_rng(2)
    rows = []
    for t in range(60):
        level = r.uniform(0, 1)
        rows += [(f"t{t}", 86400 * int(r.integers(3)), "Ohio" if t == 5 else None, int(t < 30), t % 2, int(r.uniform() < level), 1) for _ in range(r.integers(1, 30))]
    flags = spark.createDataFrame(rows, FLAGS)
    found = {(x.report, x.group_value): x for x in iv.share_intervals(flags).collect()}
    again = {(x.report, x.group_value): x for x in iv.share_intervals(flags.repartition(5)).collect()}
    assert found == again and len(found) == 3 + 1 + 2 + 2
    one = found["state", "Ohio"]
    assert (one.threads, one.pos_low, one.neg_high) == (1, None, None)
    for value in (0, 1):
        got, own = found["comment_score", str(value)], [x for x in rows if x[3] == value]
        sums = np.array([[len(p := [x[5] for x in own if x[0] == t]), sum(p)] for t in sorted({x[0] for x in own})])
        drawn = r.poisson(1, (20000, len(sums))) @ sums
        shares = drawn[:, 1] / drawn[:, 0]
        assert got.rows == len(own) and got.threads == len(sums) and (got.negprob, got.neg_low, got.neg_high) == (1, 1, 1)
        assert 0.005 <= (shares <= got.pos_low).mean() and (shares < got.pos_low).mean() <= 0.05
        assert 0.005 <= (shares >= got.pos_high).mean() and (shares > got.pos_high).mean() <= 0.05
    assert iv.share_intervals(spark.createDataFrame([], FLAGS)).collect() == []


def test_times_drawn_are_poisson_numbers():
    times = iv.times_drawn(np.arange(500, dtype=np.uint64))
    assert times.mean() == pytest.approx(1, abs=0.01) and times.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(times[0], times[1])[0, 1]) < 0.1


def test_laws_on_stored_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    reports = {(r.report, r.group_value): r for r in q.sentiment_reports_fixed_heads(spark, folder).where("report != 'thread'").collect()}
    found = q.share_confidence_intervals(spark, folder).collect()
    assert {(r.report, r.group_value) for r in found} == set(reports)
    for r in found:
        known = reports[r.report, r.group_value]
        assert (r.rows, r.posprob, r.negprob) == (known.rows, known.posprob, known.negprob)
        assert r.threads == 1 or r.pos_low <= r.pos_high and r.neg_low <= r.neg_high
    timed = q.threshold_flags(spark, folder).where("timestamp IS NOT NULL").count()
    periods = q.opinion_change_points(spark, folder).where("series = 'all'").groupBy("head").sum("comments").collect()
    assert [r[1] for r in periods] == [timed, timed]
