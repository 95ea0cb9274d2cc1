"""The choice of comments that annotators should label next, and of labels they should look at again."""

import os
from collections import Counter

from forumpulse.operators import prepare as pp
from forumpulse.operators import reports as rp
from forumpulse.operators import training as tr
from forumpulse.plans import queries as q


def test_labels_to_review(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = q.labels_to_review(spark, folder).collect()
    stored = Counter((r.Input_id, r.body, r.labeldjt) for r in q.join_labels(spark, folder).where("body IS NOT NULL").collect())
    for head, value in (("positive", 1), ("negative", -1)):
        own = [r for r in rows if r.head == head]
        assert Counter((r.Input_id, r.body, r.labeldjt) for r in own) == stored
        assert len({(r.Input_id, r.body, r.probability) for r in own}) == len({(r.Input_id, r.body) for r in own})
        cases, others = ([r.probability for r in own if (r.labeldjt == value) == side] for side in (True, False))
        means = sum(cases) / len(cases), sum(others) / len(others)
        for r in own:
            assert r.suspect == (r.probability < means[1] if r.labeldjt == value else r.probability > means[0])
        assert 0 < sum(r.suspect for r in own) < len(own) / 2


def test_changed_labels_do_not_change_their_own_scores(spark):
    """What a fold is scored with does not depend on its own labels."""
    rows = [(f"c{i}", f"text {i}", 1 if i % 3 else -1, ["good" if i % 3 else "bad", "all"]) for i in range(200)]
    schema = "Input_id string, body string, labeldjt int, grams array<string>"
    chosen = {r.Input_id for r in spark.createDataFrame(rows, schema).where(pp.fold_of("Input_id", 5, pp.DEFAULT_SEED) == 2).collect()}
    turned = [(i, b, -y if i in chosen else y, g) for i, b, y, g in rows]
    first, second = ({r.Input_id: r.pos_probability for r in tr.scores_by_other_folds(spark.createDataFrame(x, schema)).collect()} for x in (rows, turned))
    assert len(first) == 200 and 10 < len(chosen) < 100
    assert all(abs(first[i] - second[i]) < 1e-9 for i in chosen)
    assert any(abs(first[i] - second[i]) > 1e-3 for i in first if i not in chosen)


def test_missing_means_make_no_label_suspect(spark):
    rows = [("a", "x", 0, 0.9, 0.1), ("b", "y", None, 0.2, 0.3)]
    scored = spark.createDataFrame(rows, "Input_id string, body string, labeldjt int, pos_probability double, neg_probability double")
    assert [r.suspect for r in rp.contradicted_labels(scored).collect()] == [False] * 4
