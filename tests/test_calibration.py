"""Calibrated probabilities against a plain isotonic regression."""

import os
from collections import defaultdict

import numpy as np
import pytest

from forumpulse.operators import calibration as cl
from forumpulse.operators import prepare as pp
from forumpulse.sources.tables import ForumTables

SCORED = "pos_probability double, neg_probability double, labeldjt int"


def plain(pairs):
    """The non-decreasing function closest to the outcomes, linear between the given probabilities."""
    sums = defaultdict(lambda: [0, 0])
    for p, y in pairs:
        sums[p][0] += y
        sums[p][1] += 1
    blocks = []
    for p in sorted(sums):
        blocks.append([*sums[p], [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            y, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + y, blocks[-1][1] + n, blocks[-1][2] + ps]
    known = [(p, y / n) for y, n, ps in blocks for p in ps]
    return lambda x: float(np.interp(x, *zip(*known)))


def test_equal_to_a_plain_isotonic_regression(spark):
    r = np.random.default_rng(3)
    rows = []
    for _ in range(900):
        p, n = (round(float(x), 2) for x in r.uniform(0.1, 0.9, 2))
        rows.append((p, n, 1 if r.uniform() < p ** 2 else -1 if r.uniform() < 0.5 else r.choice([0, 2, None])))
    models = cl.fit_calibration(spark.createDataFrame(rows, SCORED).repartition(7))
    places = spark.createDataFrame([(i / 997, i / 997, None) for i in range(998)], SCORED)
    pos, neg = (plain([(x[i], int(x[2] == label)) for x in rows]) for i, label in ((0, 1), (1, -1)))
    for x in cl.calibrated(places, models).collect():
        assert (x.pos_calibrated, x.neg_calibrated) == pytest.approx((pos(x.pos_probability), neg(x.neg_probability)), abs=1e-9)


def test_without_heldout_rows_nothing_is_claimed(spark):
    models = cl.fit_calibration(spark.createDataFrame([], SCORED))
    assert cl.calibrated(spark.createDataFrame([(0.5, 0.5, 1)], SCORED), models).first().pos_calibrated is None
