"""The corpus pipeline on documents made up here, with shared and null ids and clashing column names."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, score string, row_key string, rest int"


def test_every_stage_decides_by_row(spark, scratch):
    r = random.Random(4)
    words = [f"w{i}" for i in range(900)]

    def text(n=60, bad=False):
        chosen = [r.choice(words) for _ in range(n)] + ["awful", "nasty"] * (3 * bad)
        r.shuffle(chosen)
        return " ".join(chosen)

    learnt = [(i, text(bad=i % 3 == 0), i % 3 == 0) for i in range(600)]
    exam, clean, twin, toxic = text(40), text(), text(), text(bad=True)
    rows = [(i, t) for i, t, _ in learnt]
    rows += [(None, exam), (None, clean), (5000, exam + " x"), (5000, twin), (5001, twin), (5001, twin), (None, toxic), (5002, None), (None, "")]
    docs = [(i, t, len(t or ""), f"s{k}", f"k{k}", k) for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(bad)) for i, _, bad in learnt], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, exam), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, scratch), "tested")
        assert left.columns == SCHEMA.replace(",", "").split()[::2], name
    made = {k: (i, t) for i, t, _, score, key, k in left.collect() if k >= 600 and (score, key) == (f"s{k}", f"k{k}")}
    assert made == {601: (None, clean), 603: (5000, twin), 607: (5002, None), 608: (None, "")}
    good = sum(1 for x in left.collect() if x.rest < 600 and x.rest % 3)
    bad = sum(1 for x in left.collect() if x.rest < 600 and x.rest % 3 == 0)
    assert good > 380 and bad < 20
    assert corpus_pipeline.run(spark, scratch).select("doc_id", "piece").count() == left.count()


def test_empty_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
