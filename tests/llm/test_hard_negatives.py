"""Hard negatives against a comparison of all pairs, on rows made up here."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from forumpulse.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_rows():
    r = np.random.default_rng(5)
    centres = r.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + r.normal(size=20)).tolist(), int(i % 4), "x") for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 3, "x") for i in range(40)]  # equal vectors
    rows += [(2000, None, 1, "x"), (2050, [1.0, None], 1, "x"), (2100, [float("nan")] * 20, 1, "x"), (2150, [float("inf")], 2, "x"),
             (2200, [1.0] * 20, None, "x"), (2250, [], 1, "x"), (2300, [0.5], 2, "x"), (None, [1.0] * 20, 1, "x"), (2350, [1e30], 1, "x"),
             (2400, [-3.0] * 20, 9, "x"), (2450, [-3.0] * 20, 9, "x"), (600, [1.0] * 20, 1, "x"), (600, [1.0] * 20, 1, "x")]
    return rows


def plain(rows, every):
    known = {}
    for i, v, label, _ in rows:
        if i is None or v is None or label is None or not all(x is not None and math.isfinite(x) for x in v) or sum(x * x for x in v) > 1e11:
            continue
        known[i] = label, np.array([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (20 - len(v)))
    out = set()
    for a, (label, v) in known.items():
        if a % every:
            continue
        sides = defaultdict(list)
        for b, (other, w) in known.items():
            if a != b:
                sides[label == other].append((-int(v @ w), b))
        for score, positive in sorted(sides[True])[:5]:
            fits = [(s, b) for s, b in sorted(sides[False]) if -50 * score <= -100 * s <= -95 * score]
            out |= {(a, positive, k + 1, b, -score, -s) for k, (s, b) in enumerate(fits[:3])}
    return out


def test_equal_to_all_pairs(spark):
    rows = made_up_rows()
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows, 5)


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []


def test_intervals_hold_the_scores_and_rule_rows_out():
    r = np.random.default_rng(6)
    rows = np.rint(r.normal(size=(500, 64)) * 30 + 100).astype(np.int64)
    anchors = np.rint(r.normal(size=(30, 64)) * 60).astype(np.int64)
    low, high = hn.score_intervals(anchors, *hn.encode(rows))
    exact = anchors @ rows.T
    assert ((low <= exact) & (exact <= high)).all()
    assert (high - low).mean() < 2 * (np.linalg.norm(anchors, axis=1).mean() * np.linalg.norm(rows, axis=1).mean()) / 3
