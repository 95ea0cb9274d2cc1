"""Collocations against SQL on stored tables and a plain count on rows made up here."""

import os
import random
import re
from collections import Counter

import duckdb
import pytest

from forumpulse.llm import collocations as co
from forumpulse.llm import queries
from forumpulse.llm.duckdb_sql import PHRASE_COLLOCATIONS
from tests.compare import rows_of, spark_rows


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equal_to_sql(spark, data_root, size):
    folder = os.path.join(data_root, size)
    columns, found = spark_rows(queries.phrase_collocations(spark, folder))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    result = con.sql(PHRASE_COLLOCATIONS)
    assert found == rows_of([dict(zip(result.columns, r)) for r in result.fetchall()], columns)


def plain(rows, longest, least, share, most):
    counts, totals = Counter(), Counter()
    for lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i: i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    common = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in common.items():
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        held = any(other == lang and len(w) > len(words) and 100 * b >= share * a
                   and any(w[i: i + len(words)] == words for i in range(len(w))) for (other, w), b in common.items())
        if not held:
            out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= most:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equal_to_a_plain_count(spark, monkeypatch, longest):
    monkeypatch.setattr(co, "_TALLY_WORDS", 500)
    r = random.Random(11)
    words = ["a", "B", "c", "É", "ß", "d d", "x-y", "e"]
    ends = [" ", " ", " ", "\t ", ". ", "\n", ",", " "]
    texts = ["".join(r.choice(words) + r.choice(ends) for _ in range(r.choice([0, 1, 30, 60]))) for _ in range(60)]
    rows = [(r.choice(["en", "de", None]), t, "x") for t in [*texts, None, "", " ", "..", "a b " * 3000, "new york city " * 15, *["same text here"] * 12]]
    docs = spark.createDataFrame(rows, "lang string, text string, n string").repartition(3)
    found = co.collocations(docs, longest=longest, most=40).collect()
    assert sorted(tuple(x) for x in found) == sorted(plain(rows, longest, 10, 50, 40))


def test_stored_rows_stay_short_however_long_a_text_is(spark):
    docs = spark.createDataFrame([("en", "a b " * 20000), ("en", "a, b. " * 20000)], "lang string, text string")
    frequent = co.GroupFilter(co.with_word_keys(co.word_counts(docs)))
    sizes = [len(r["words"]) for r in co.occurrences(docs, frequent, 3).collect()]
    assert max(sizes) <= co.ROW_WORDS + 2
    assert sum(sizes) >= 40000


def test_nothing_to_find(spark):
    schema = "lang string, text string"
    assert co.collocations(spark.createDataFrame([], schema)).collect() == []
    assert co.collocations(spark.createDataFrame([("en", "once only")], schema)).collect() == []
