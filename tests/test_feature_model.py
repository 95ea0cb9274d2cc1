"""The feature model of large and odd vocabularies."""

import pytest
from pyspark.sql import functions as F

from forumpulse.operators import training as tr
from forumpulse.operators.vocabulary import Vocabulary


@pytest.mark.parametrize("terms", [("b", "", "a_b", "é", "𝒳\t", ""), ("one\nline", "a"), ("",), ("a",)])
def test_terms_keep_their_order(spark, terms):
    assert tuple(tr.feature_model(Vocabulary(terms, (1,) * len(terms))).vocabulary) == terms


def test_a_large_vocabulary_is_not_handed_over_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(tr.CountVectorizerModel, "_new_java_array", lambda *_: pytest.fail("one call for each term"))
    terms = tuple(f"term{i}" for i in range(1 << 18))
    model = tr.feature_model(Vocabulary(terms, (1,) * len(terms)))
    row = model.transform(spark.range(1).select(F.array(F.lit("term7"), F.lit("term262143"), F.lit("new")).alias("grams"))).first()
    assert row.features.indices.tolist() == [7, 262143] and row.features.values.tolist() == [1.0, 1.0]
