"""Rows that occur many times, share an id or contradict each other; all texts are made up here."""

import random
import time

from forumpulse.llm.labelled import labelled_sample
from forumpulse.llm.near_duplicates import near_duplicates

R = random.Random(3)
WORDS = [R.choice("bcdfg") + str(i) for i in range(3000)]


def made_up(n):
    return [R.choice(WORDS) for _ in range(n)]


def test_many_copies_of_two_similar_documents(spark):
    base = made_up(200)
    texts = [" ".join(base), " ".join([*base[:-1], "other"])]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def seconds(docs, count):
        start = time.monotonic()
        found = near_duplicates(docs).groupBy("doc_id", "component_id", "kept").count().collect()
        assert {tuple(r) for r in found} == {(0, 0, True, count), (1, 0, False, count)}
        return time.monotonic() - start

    seconds(rows, 1)
    once = seconds(rows, 1)
    copies = spark.range(10_000).select("id").crossJoin(rows).select("doc_id", "text")
    assert seconds(copies, 10_000) < 4 * once + 10


def test_different_texts_with_one_id_stay_apart(spark):
    one, two = made_up(100), made_up(100)
    near = [" ".join([*x[:-1], "other"]) for x in (one, two)]
    rows = [(5, " ".join(one)), (5, " ".join(two)), (7, near[0]), (3, near[1]), (None, near[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 5, True), (5, 3, False), (7, 5, False), (3, 3, True), (None, None, True)], key=str)


def test_contradicting_labels_take_no_part(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (0, 0), (1, 1), (1, 1), (2, 0), (2, None), (3, 7), (None, 1)], "doc_id long, toxic int")
    assert {(r.doc_id, r.label) for r in labelled_sample(docs, labels, "toxic", 9).collect()} == {(1, 1.0), (2, 0.0)}
