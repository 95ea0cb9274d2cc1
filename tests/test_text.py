import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forumpulse.operators import text_jobs as tj
from tests import brute

# Made-up bodies and their expected grams, as space-separated lists.
GRAM_CASES = [
    ("Red fox runs", "red fox runs red_fox fox_runs red_fox_runs"),
    ("Good plan, bad timing.", "good plan bad timing good_plan bad_timing"),
    ("A\tB\nC", "a b c a_b b_c a_b_c"),
    ("a\xa0b", "a b a_b"),
    ('He said "no way"', "he said no way he_said said_no no_way he_said_no said_no_way"),
    ("don't dont", "don't dont don't_dont"),
    ("dogs' day", "dogs day dogs_day"),
    ("U.S. won 3.5", "u.s won 3.5 won_3.5"),
    ("a,b", "a,b"),
    ("a. .b", "a b"),
    ("! go on", "go on go_on"),
    ("wait... what", "wait what"),
    ("no no", "no no no_no"),
    ("(a) b-c", "(a) b-c (a)_b-c"),
    ("a_b, a b", "a_b a b a_b"),
    ("**Big** __win__ #1", "big win 1 big_win win_1 big_win_1"),
    ("[the post](https://a.io/x) ok", "the post ok the_post post_ok the_post_ok"),
    ("see http://a.io now", "see now see_now"),
    ("[deleted]", "deleted"),
    ("&gt; yes", "&gt yes"),
    ("sure /s", "sure /s sure_/s"),
    ("see https://www.a.io right now", "see right now see_right right_now see_right_now"),
    ("see https://www.a.io", "see"),
    ("awww cute", "awww cute awww_cute"),
    ("HTTP://A.IO ok", "ok"),
    ("[sub](/r/news)", "sub"),
    ("wait ... what", "wait what"),
    ('a "" b', "a b a_b"),
    ("ΟΔΟΣ ΣΑΣ", "οδος σας οδος_σας"),
    ("İstanbul", "i̇stanbul"),
    (None, ""),
    ("", ""),
]


def _frame(spark, bodies):
    return spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "id string, body string")


def test_documented_gram_cases(spark):
    df = _frame(spark, [c[0] for c in GRAM_CASES])
    got = {r.id: " ".join(r.grams) for r in tj.comment_ngrams(df).collect()}
    for i, (body, expected) in enumerate(GRAM_CASES):
        assert got[str(i)] == expected, body


def test_tokenize_example(spark):
    df = _frame(spark, ['"well" ... u.s. won 3.5, ok'])
    toks = [r.token for r in tj.tokenize(df).orderBy("pos").collect()]
    assert toks == ["well", ".", ".", ".", "u.s", ".", "won", "3.5", ",", "ok"]


@pytest.mark.parametrize(
    "body, expected",
    [
        ("see http://a.io now", "see  now"),
        ("see https://www.a.io", "see "),
        ("awww cute", "awww cute"),
        ("xhttp://a", "xhttp://a"),
    ],
)
def test_strip_urls_cases(spark, body, expected):
    got = tj.strip_urls(tj.strip_markup(tj.normalize_text(_frame(spark, [body])))).first().text
    assert got == expected


def test_normalize_is_idempotent_and_collapses_space(spark):
    bodies = ["  A  b\r\n\tC  ", "x​y", None, "Σ ΑΣ."]
    once = tj.normalize_text(_frame(spark, bodies))
    twice = tj.normalize_text(once.withColumnRenamed("text", "body"))
    a = {r.id: r.text for r in once.collect()}
    b = {r.id: r.text for r in twice.collect()}
    assert a == b
    assert a["0"] == " a b c "
    assert a["1"] == "x​y"
    assert a["2"] == ""
    assert all("  " not in v for v in a.values())


# Made-up test text: a mix of letters, punctuation, quotes, markup, URL pieces and spaces.
ALPHABET = list("ab AB.,!?;:'\"*#[]()_/-hwtps\t\n\xa0") + ["http:", "https:", "www.", "(http:", "/r/", "__"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=1, max_size=30))
def test_grams_match_brute_force(spark, bodies):
    df = _frame(spark, bodies)
    got = {r.id: list(r.grams) for r in tj.comment_ngrams(df).collect()}
    for i, body in enumerate(bodies):
        assert got[str(i)] == brute.grams(body), repr(body)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=40).map("".join), min_size=1, max_size=30))
def test_tokens_and_clauses_agree(spark, bodies):
    df = _frame(spark, bodies)
    toks = {}
    for r in tj.tokenize(df).collect():
        toks.setdefault(r.id, []).append((r.pos, r.token))
    clauses = {}
    for r in tj.split_clauses(df).collect():
        clauses.setdefault(r.id, []).append((r.clause_no, list(r.clause)))
    for i, body in enumerate(bodies):
        words = [t for _, t in sorted(toks.get(str(i), [])) if t not in brute.PUNCT]
        joined = [w for _, c in sorted(clauses.get(str(i), [])) for w in c]
        assert joined == words, repr(body)
        assert [t for _, t in sorted(toks.get(str(i), []))] == brute.tokens(brute.clean(body))


def test_ngram_count_law(spark, data_root):
    comments = spark.read.parquet(f"{data_root}/sf0.001/comments.parquet").select("id", "body")
    rows = tj.with_clauses(comments).select("id", "__clauses")
    from forumpulse.functions import text as tx
    from pyspark.sql import functions as F

    checked = rows.select(
        F.size(tx.ngrams("__clauses", 2)).alias("n2"),
        F.aggregate("__clauses", F.lit(0), lambda acc, c: acc + F.greatest(F.size(c) - 1, F.lit(0))).alias("law2"),
        F.size(tx.ngrams("__clauses", 3)).alias("n3"),
        F.aggregate("__clauses", F.lit(0), lambda acc, c: acc + F.greatest(F.size(c) - 2, F.lit(0))).alias("law3"),
    )
    assert checked.where("n2 != law2 OR n3 != law3").count() == 0


def test_long_punctuation_runs_inside_words_take_linear_time(spark):
    word = "a" + "." * 200_000 + "b"
    started = time.monotonic()
    rows = tj.tokenize(spark.createDataFrame([("1", f"({word}.. '.{word}")], "id string, body string")).collect()
    assert [r.token for r in rows] == ["(" + word, ".", ".", ".", word]
    assert time.monotonic() - started < 20


def test_tokens_of_odd_bodies(spark):
    bodies = [None, "", " ", "\"'", "'.\"!", "a\".'b'.", "'", "...", "a.'", "\U0001f600. .\U0001f600"] + ["it's. so"] * 2
    rows = tj.tokenize(spark.createDataFrame([(None, b) for b in bodies], "id string, body string")).collect()
    want = [(i, t) for b in bodies for i, t in enumerate(brute.tokens(brute.clean(b or "")))]
    assert sorted((r.pos, r.token) for r in rows) == sorted(want)
    assert len(rows) == 2 + 2 + 3 + 2 + 4 + 2 * 3


def test_tokens_of_very_long_words(spark):
    body = "a." * 300_000 + "b" + "!" * 1000
    rows = tj.tokenize(spark.createDataFrame([("1", body)], "id string, body string")).collect()
    assert len(rows) == 1001 and rows[0].token == body[:600_001]
