"""Jobs with trained heads, and reports on authors and replies, checked against their laws."""

from collections import Counter

import pytest

from forumpulse.operators import reports as rp
from forumpulse.plans import queries as q


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_topics_share_their_days(spark, small):
    days = {}
    for r in q.topic_sentiment_by_day(spark, small).collect():
        days.setdefault(r.topic, {})[r.Date] = r
    assert days.keys() == {"dem", "gop", "djt"}
    assert len({tuple(sorted((str(d), r.comments) for d, r in rows.items())) for rows in days.values()}) == 1
    for r in q.daily_sentiment_entry(spark, small).collect():
        assert days["djt"][r.Date].posprob == pytest.approx(r.posprob, abs=0.01)


def test_authors(spark, small):
    known = q.author_stance_profile(spark, small, least=1).collect()
    assert "[deleted]" not in {r.author for r in known}
    often = {r.author for r in q.author_stance_profile(spark, small).collect()}
    assert often == {r.author for r in known if r.comments >= 10}


def test_replies_match_all_pairs(spark):
    # Made-up flags: repeated parents and replies, a reply to a thread, one to an unknown comment.
    rows = [("a", "t3_x", 1, 0), ("a", "t3_x", 0, 0), ("b", "t1_a", 1, 1), ("b", "t1_a", 1, 1), ("c", "t1_b", 0, 1),
            ("d", "t1_z", 1, 0), ("e", None, 1, 0), (None, "t1_", 1, 0)]
    flags = spark.createDataFrame(rows, "cid string, parent_id string, p_test int, n_test int")
    expected = {}
    for _, parent, p, n in rows:
        for cid, _, pp, pn in rows:
            if cid is not None and parent == f"t1_{cid}":
                expected.setdefault((pp, pn), []).append((p, n))
    got = {(r[0], r[1]): tuple(r)[2:] for r in rp.reply_sentiment(flags).collect()}
    assert got == {k: (len(v), sum(x[0] for x in v) / len(v), sum(x[1] for x in v) / len(v)) for k, v in expected.items()}
