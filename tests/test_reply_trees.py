"""Sums over reply trees and weighted draws, on small rows made up here."""

import random

from forumpulse.operators.prepare import draw_by_weight
from forumpulse.operators.reply_trees import reply_tree_sentiment


def below(parent, cid):
    """All comments that reach ``cid``, by walking up from each one."""
    found = []
    for start in parent:
        at, seen = parent[start], set()
        while at is not None and at not in seen:
            if at == cid:
                found.append(start)
            seen.add(at)
            at = parent.get(at)
    return found


def test_trees_equal_a_walk_from_every_comment(spark):
    r = random.Random(5)
    parent = {"c0": None} | {f"c{i}": f"c{r.choice([0, i - 1, r.randrange(i)])}" for i in range(1, 60)}
    parent |= {f"d{i}": f"d{i - 1}" for i in range(1, 20)} | {"d0": "gone"}
    parent |= {"x": "y", "y": "z", "z": "x", "self": "self", "u": "x", "v": "u", "w": "self"}  # circles and what hangs on them
    comments = [(c, p and "t1_" + p, 2) for c, p in parent.items()] + [("c5", "t1_d3", 1), ("c0", "t3_thread", 1)]
    flags = [(c, r.randrange(2), r.randrange(2)) for c in parent if c not in ("c1", "d4") for _ in range(r.choice([1, 1, 2]))]
    got = reply_tree_sentiment(spark.createDataFrame(flags, "cid string, p_test int, n_test int"),
                               spark.createDataFrame(comments, "id string, parent_id string, retrieved_utc long")).collect()
    stored = {c: p if p in parent and c not in ("x", "y", "z", "self") else None for c, p in parent.items()}
    want = {}
    for c in parent:
        under = set(below(stored, c))
        rows = [f for f in flags if f[0] in under]
        if rows:
            want[c] = (len(rows), sum(f[1] for f in rows) / len(rows), sum(f[2] for f in rows) / len(rows))
    assert {x.cid: (x.replies, x.posprob, x.negprob) for x in got} == want and len(got) == len(want)


def test_draws_follow_the_weights_and_repeat(spark):
    rows = spark.range(20_000).selectExpr("CAST(id AS STRING) AS cid", "CAST(id % 4 AS DOUBLE) AS weight")
    drawn = [tuple(r) for r in draw_by_weight(rows, "weight", "cid", 400, 1).orderBy("draw").select("draw", "cid", "weight").collect()]
    assert [d[0] for d in drawn] == list(range(1, 401)) and len({d[1] for d in drawn}) == 400
    again = draw_by_weight(rows.repartition(7), "weight", "cid", 50, 1).orderBy("draw").select("draw", "cid", "weight").collect()
    assert [tuple(r) for r in again] == drawn[:50]
    # Weights 1, 2 and 3 are equally common, so the mean weight drawn is 14 / 6.
    assert abs(sum(d[2] for d in drawn) / 400 - 14 / 6) < 4 * 0.75 / 20 and min(d[2] for d in drawn) > 0
