"""Properties of the physical plans that matter at scale."""

import contextlib
import io
import os
import re

from forumpulse.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _hash_exchange_inputs(plan: str) -> list[str]:
    blocks = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]\nArguments: (\w+)", plan)
    return [cols for cols, kind in blocks if kind == "hashpartitioning"]


def test_flag_plan_is_jvm_only_and_never_shuffles_text(spark, data_root):
    plan = _plan(q.threshold_flags(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    for cols in _hash_exchange_inputs(plan):
        assert "body#" not in cols and "grams#" not in cols, cols


def test_few_labels_are_broadcast_and_no_comment_moves(spark, data_root):
    for job in (q.join_labels, q.labelled_ngrams):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert "BroadcastHashJoin" in plan and not _hash_exchange_inputs(plan)


def test_comment_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(q.threshold_flags(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>\n", plan)
    comment_schemas = [s for s in schemas if "body" in s]
    assert comment_schemas
    for s in comment_schemas:
        for unused in ("author:", "community:", "parent_id:", "retrieved_utc:"):
            assert unused not in s


def test_reports_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(q.sentiment_reports_fixed_heads(spark, os.path.join(data_root, "sf0.001")))
    assert "Expand" in plan  # one pass for all five grouping sets
    assert "partial_sum" in plan or "partial_count" in plan


def test_trained_scoring_is_map_only(spark, data_root):
    from forumpulse.operators import training as tr
    from forumpulse.plans import scoring as sc
    from forumpulse.sources.tables import ForumTables

    t = ForumTables(spark, os.path.join(data_root, "sf0.001"))
    models = tr.train_without_validation(sc.labelled_grams(t.comments, t.labels))
    scored = models.score(sc.scoreable_rows(t.comments), keep=["cid"])
    plan = _plan(scored)
    assert not _hash_exchange_inputs(plan)
    assert not any(node in plan for node in PYTHON_NODES)


def test_thread_join_is_salted_exactly_when_a_thread_is_hot(spark, data_root):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        data_dir = os.path.join(data_root, "sf0.01")
        hot = q.pp.hot_threads(q.ForumTables(spark, data_dir).comments).collect()
        plan = _plan(q.threshold_flags(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert all(2 <= r[1] <= 16 for r in hot)
    assert ("__r_salt" in plan) == bool(hot)


def test_every_body_is_cleaned_once(spark, data_root):
    for job in (q.split_clauses, q.tokenize):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("lower(") == 1


def test_tokens_need_no_function_call_for_each_word(spark, data_root):
    plan = q.tokenize(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode(" in plan and "lambda" not in plan


def test_marks_are_deleted_without_looking_up_every_character(spark):
    from forumpulse.operators import text_jobs as tj

    rows = spark.createDataFrame([("1", "*so* [it] __is__ #1")], "id string, body string")
    grams = tj.comment_ngrams(rows)
    plan = grams._jdf.queryExecution().analyzed().toString()
    assert "replace(" in plan and "translate(" not in plan
    assert grams.first().grams[:4] == ["so", "it", "is", "1"]


def test_heads_of_all_topics_share_one_feature_vector(spark, data_root):
    plan = q.topic_sentiment_by_day(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("AS features#") == 1


def test_text_read_by_one_task_is_parsed_by_every_core(spark):
    from pyspark.sql import functions as F

    from forumpulse.plans import scoring as sc

    comments = spark.range(0, 2000, 1, 1).selectExpr(
        "CAST(id AS STRING) AS id", "'a b' AS body", "id AS created_utc", "'' AS author_flair_text", "'t3_a' AS link_id", "id AS score")
    assert comments.select(F.spark_partition_id()).distinct().count() == 1
    tasks = sc.scoreable_rows(comments).select("cid", F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism
    assert sum(t["count"] for t in tasks) == 2000
