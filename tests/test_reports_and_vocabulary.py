import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import reports as rp
from forumpulse.operators import vocabulary as vc

FLAG_DDL = ("p_test int, n_test int, link_id string, state int, timestamp bigint, "
            "author_flair_text string, c_score bigint, s_score bigint")
FLAG_ROWS = [
    (1, 0, "a", 1, 1704067200, "Texas", 5, 10),
    (1, 1, "a", 1, 1704153599, "Texas", 5, 10),
    (0, 1, "b", 1, 1704153600, "Ohio", -2, 10),
    (1, 0, "b", 0, 1704153601, None, 0, 10),
]


@pytest.fixture()
def flags(spark):
    return spark.createDataFrame(FLAG_ROWS, FLAG_DDL)


def _as_dict(df, key):
    return {r[key]: (r.posprob, r.negprob) for r in df.collect()}


def test_five_reports(flags):
    assert _as_dict(rp.sentiment_by_thread(flags), "link_id") == {"a": (1.0, 0.5), "b": (0.5, 0.5)}
    assert _as_dict(rp.sentiment_by_day(flags), "Date") == {
        dt.date(2024, 1, 1): (1.0, 0.5), dt.date(2024, 1, 2): (0.5, 0.5)}
    assert _as_dict(rp.sentiment_by_state(flags), "author_flair_text") == {"Texas": (1.0, 0.5), "Ohio": (0.0, 1.0)}
    assert _as_dict(rp.sentiment_by_comment_score(flags), "c_score") == {5: (1.0, 0.5), -2: (0.0, 1.0), 0: (1.0, 0.0)}
    assert _as_dict(rp.sentiment_by_submission_score(flags), "s_score") == {10: (0.75, 0.5)}


def test_combined_reports_equal_the_five(flags):
    got = {(r.report, r.group_value): (r.rows, r.posprob, r.negprob) for r in rp.all_reports(flags).collect()}
    assert got == {
        ("thread", "a"): (2, 1.0, 0.5), ("thread", "b"): (2, 0.5, 0.5),
        ("day", "2024-01-01"): (2, 1.0, 0.5), ("day", "2024-01-02"): (2, 0.5, 0.5),
        ("state", "Texas"): (2, 1.0, 0.5), ("state", "Ohio"): (1, 0.0, 1.0),
        ("comment_score", "5"): (2, 1.0, 0.5), ("comment_score", "-2"): (1, 0.0, 1.0),
        ("comment_score", "0"): (1, 1.0, 0.0), ("submission_score", "10"): (4, 0.75, 0.5),
    }


def test_threshold_sweep_is_monotone_and_consistent(spark):
    rows = [(i / 100.0, (100 - i) / 100.0) for i in range(100)] + [(0.2, 0.25)]
    df = spark.createDataFrame(rows, "pos_probability double, neg_probability double")
    sweep = {(r.head, r.threshold): r.flagged for r in rp.threshold_sweep(df).collect()}
    for head in ("positive", "negative"):
        values = [sweep[(head, k / 20)] for k in range(1, 20)]
        assert values == sorted(values, reverse=True)
    assert sweep[("positive", 0.2)] == sum(1 for p, _ in rows if p > 0.2)
    assert sweep[("negative", 0.25)] == sum(1 for _, n in rows if n > 0.25)


def test_quantiles_within_rank_error(spark):
    rows = [(i / 1000.0, 1 - i / 1000.0) for i in range(1000)]
    df = spark.createDataFrame(rows, "pos_probability double, neg_probability double")
    n = len(rows)
    for r in rp.probability_quantiles(df).collect():
        col = [p for p, _ in rows] if r.head == "positive" else [q for _, q in rows]
        below = sum(1 for v in col if v < r.probability)
        at_most = sum(1 for v in col if v <= r.probability)
        assert below <= (r.quantile + 0.01) * n and at_most >= (r.quantile - 0.01) * n


def test_top_negative_threads_order(spark):
    rows = []
    for t, (n, neg) in {"x": (60, 30), "y": (60, 30), "z": (80, 40), "w": (10, 10)}.items():
        rows += [(t, 0, 1 if i < neg else 0) for i in range(n)]
    df = spark.createDataFrame(rows, "link_id string, p_test int, n_test int")
    got = [(r.rank, r.link_id, r.comments) for r in rp.top_negative_threads(df).collect()]
    assert got == [(1, "z", 80), (2, "x", 60), (3, "y", 60)]


def _docs(spark, docs):
    return spark.createDataFrame([(d,) for d in docs], "grams array<string>")


def test_vocabulary_min_df_and_order(spark):
    docs = [["keep", "x"]] * 10 + [["nine"]] * 9 + [["rep"] * 10] + [["b", "a"]] * 12
    vocab = vc.fit_vocabulary(_docs(spark, docs), min_df=10)
    assert list(vocab.terms) == ["a", "b", "keep", "x"]
    assert list(vocab.doc_freqs) == [12, 12, 10, 10]


def test_vocabulary_cap_keeps_most_frequent(spark):
    docs = []
    for i in range(30):
        docs += [[f"t{i:02d}"]] * (10 + i % 7)
    capped = vc.fit_vocabulary(_docs(spark, docs), min_df=10, max_terms=9)
    full = vc.fit_vocabulary(_docs(spark, docs), min_df=10)
    assert list(capped.terms) == list(full.terms)[:9]


def test_empty_vocabulary_is_an_error(spark):
    with pytest.raises(vc.EmptyVocabulary):
        vc.fit_vocabulary(_docs(spark, [["a"]] * 9), min_df=10)


def test_thresholds_are_strict(spark):
    from forumpulse.operators import heads as hd

    df = spark.createDataFrame([(0.2, 0.25), (0.21, 0.25), (0.9, 0.9), (0.2000001, 0.2500001)],
                               "pos_probability double, neg_probability double")
    got = [(r.p_test, r.n_test) for r in hd.threshold_flags(df).collect()]
    assert got == [(0, 0), (1, 0), (1, 1), (1, 1)]


def test_vectors_are_binary_and_ignore_unknown_terms(spark):
    from forumpulse.operators import training as tr

    vocab = vc.Vocabulary(("plan", "great"), (20, 10))
    docs = spark.createDataFrame([(["great", "great", "plan", "zzz"],), (["zzz", "yyy"],), ([],)], "grams array<string>")
    rows = tr.feature_model(vocab).transform(docs).collect()
    assert rows[0].features.toArray().tolist() == [1.0, 1.0]
    assert rows[1].features.numNonzeros() == 0 and rows[2].features.numNonzeros() == 0
    present = vc.vectorize(docs.withColumn("k", F.monotonically_increasing_id()), vocab.to_df(spark), key="k")
    assert sorted((r.term_index, r.term) for r in present.collect()) == [(0, "plan"), (1, "great")]


def test_distributed_top_terms_equal_a_plain_sort(spark):
    # Many ties at every frequency, spread over several partitions.
    rows = [(f"t{i:04d}", 10 + (i * 7) % 13) for i in range(3000)]
    cands = spark.createDataFrame(rows, "term string, doc_freq long").repartition(7)
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:1234]
    got = sorted(((r.term, r.doc_freq) for r in vc.top_terms(cands, 1234).collect()), key=lambda r: (-r[1], r[0]))
    assert got == expected
