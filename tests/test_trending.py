"""Trending terms from stored summaries against exact shares."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from forumpulse.functions.scalars import epoch_to_date
from forumpulse.operators.text_jobs import add_grams
from forumpulse.operators.trending import TermSummaries
from forumpulse.plans import queries as q


@pytest.fixture(scope="module")
def comments(spark, data_root):
    return q.scan_comments(spark, os.path.join(data_root, "sf0.001")).cache()


@pytest.fixture(scope="module")
def by_day(comments):
    """{day: (comments, {term: comments with it})}, counted without the summaries."""
    days = defaultdict(lambda: [0, Counter()])
    for r in add_grams(comments.where("created_utc IS NOT NULL").select(epoch_to_date("created_utc").alias("day"), "body")).collect():
        days[r.day][0] += 1
        days[r.day][1].update(set(r.grams))
    return days


def shares(by_day, first, last):
    chosen = [v for day, v in by_day.items() if first <= day <= last]
    total = sum(n for n, _ in chosen)
    return defaultdict(float, {t: n / total for t, n in sum((c for _, c in chosen), Counter()).items()})


def check(found, now, before, error, k):
    """The stated error holds for every listed term, and no other term clearly belongs among them."""
    assert [r["rank"] for r in found] == list(range(1, k + 1))
    for r in found:
        assert now[r.term] - error <= r.share <= now[r.term] + 1e-12 and before[r.term] - error <= r.earlier_share <= before[r.term] + 1e-12
        assert r.growth == pytest.approx((r.share + 0.01) / (r.earlier_share + 0.01))
    others = set(now) - {r.term for r in found}
    assert max((now[t] - error + 0.01) / (before[t] + error + 0.01) for t in others) <= found[-1].growth


@pytest.mark.parametrize("error", [0.001, 0.1])
def test_any_days_within_the_error(spark, comments, by_day, tmp_path, error):
    summaries = TermSummaries(spark, str(tmp_path), error)
    for n, part in enumerate(comments.randomSplit([0.5, 0.3, 0.2], 7)):
        assert summaries.take(f"part {n}", part) and not summaries.take(f"part {n}", comments)
    first = min(d for d, (n, _) in by_day.items() if n > 5)
    for length in (1, 7, 20):
        a, b = first + timedelta(days=7), first + timedelta(days=40)
        ranges = [(a, a + timedelta(days=length)), (b, b + timedelta(days=2 * length))]
        found = summaries.between(*[tuple(map(str, r)) for r in ranges], k=7).orderBy("rank").collect()
        check(found, shares(by_day, *ranges[1]), shares(by_day, *ranges[0]), error, 7)
    weeks = defaultdict(list)
    for r in summaries.weekly(5).orderBy("rank").collect():
        weeks[r.week_start].append(r)
    assert len(weeks) > 8
    for week, found in weeks.items():
        assert week.weekday() == 0
        check(found, shares(by_day, week, week + timedelta(days=6)), shares(by_day, week - timedelta(days=7), week - timedelta(days=1)), error, 5)


def test_no_comments(spark, comments, tmp_path):
    summaries = TermSummaries(spark, str(tmp_path))
    assert summaries.weekly().collect() == []
    assert summaries.take("none", comments.limit(0)) and summaries.weekly().collect() == []
