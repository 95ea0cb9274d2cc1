"""Personal data that no pattern describes, and very long runs of numbers."""

import os
import tracemalloc

import pytest

from forumpulse.llm import personal_data as pd


@pytest.fixture(scope="module")
def field(spark, data_root):
    return pd.fit_field(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")))


# All invented.
@pytest.mark.parametrize("text, found", [
    ("my password: correcthorse ok", [("secret", "correcthorse")]),
    ("write to anna at example dot org today", [("email", "anna at example dot org")]),
    ("mail bob at mail dot site dot com", [("email", "bob at mail dot site dot com")]),
    ("call 00 49 30 12 34 56 78 90 now", [("phone", "00 49 30 12 34 56 78 90")]),
    ("rooms 13 14 15 and 16", []), ("we met at noon", []), ("password: ", []), ("password:", []), ("the secret is out", []), ("", []),
    (" at a dot  b", []),
])
def test_what_patterns_miss(field, text, found):
    assert [(kind, text[a:b]) for kind, a, b in pd.find_spans(text, field)[1]] == found


def test_long_runs_are_divided_as_a_whole_in_little_memory(field):
    text = " ".join(f"+49 30 {i * 7919 % 9999999}" if i % 5 == 0 else str(i * 31 % 977) for i in range(3000))
    before, run = next(pd.runs(text))
    tokens = list(run)
    whole = [(tokens[i][0], tokens[j - 1][1], kind) for i, j, kind in field.best(text, before, tokens)[0]]
    assert list(field.divide(text)) == whole and len(whole) > 500
    peaks = []
    for n in (1, 4):
        longer = " ".join([text] * n)
        tracemalloc.start()
        assert sum(1 for _ in field.divide(longer)) > 500
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
