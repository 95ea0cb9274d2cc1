import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date, strip_link_prefix
from forumpulse.operators import prepare as pp
from forumpulse.operators import skew

COMMENT_DDL = "id string, body string, created_utc bigint, author_flair_text string, link_id string, score bigint"


def test_binarize_labels(spark):
    labels = spark.createDataFrame(
        [("a", 0, 0, 1), ("b", 0, 0, -1), ("c", 0, 0, 0), ("d", 0, 0, None), ("e", 0, 0, 2)],
        "Input_id string, labeldem int, labelgop int, labeldjt int",
    )
    got = {r.Input_id: (r.positive, r.negative) for r in pp.binarize_labels(labels).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 0), "d": (0, 0), "e": (0, 0)}


def test_quote_and_sarcasm_filters(spark):
    rows = [("1", "&gt; hi"), ("2", "> hi"), ("3", "a &gt; b"), ("4", "&GT; x"), ("5", " &gt; x"),
            ("6", "sure /s"), ("7", "x.com/story"), ("8", "sure /S"), ("9", None)]
    df = spark.createDataFrame(rows, "id string, body string")
    kept_q = {r.id for r in pp.filter_quotes(df).collect()}
    kept_s = {r.id for r in pp.filter_sarcasm(df).collect()}
    assert kept_q == {"2", "3", "4", "5", "6", "7", "8", "9"}
    assert kept_s == {"1", "2", "3", "4", "5", "8", "9"}


def test_state_flag(spark):
    flairs = ["Texas", "District Of Columbia", "texas", "District of Columbia", "Texas ", "New York City", "", None]
    df = spark.createDataFrame([(f,) for f in flairs], "author_flair_text string")
    got = [r.state for r in pp.flag_state(df).collect()]
    assert got == [1, 1, 0, 0, 0, 0, 0, 0]


def test_link_prefix_and_dates_ignore_time_zone(spark):
    df = spark.createDataFrame(
        [("t3_ab", 1704067199), ("t1_ab", 1704067200), ("t3", 0), ("t3_", -1), (None, None)],
        "link_id string, s bigint",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [(r.l, r.d) for r in df.select(strip_link_prefix("link_id").alias("l"), epoch_to_date("s").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [
        ("ab", dt.date(2023, 12, 31)),
        ("ab", dt.date(2024, 1, 1)),
        ("", dt.date(1970, 1, 1)),
        ("", dt.date(1969, 12, 31)),
        (None, None),
    ]


def test_sample_and_split_ignore_partitioning(spark):
    ids = spark.range(20000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"))
    twice = ids.unionByName(ids)  # every id twice: kept or dropped together
    a = {r.id for r in pp.sample_by_key(twice.repartition(3), "id").collect()}
    b = {r.id for r in pp.sample_by_key(twice.repartition(11), "id").collect()}
    assert a == b
    n = 20000
    assert abs(len(a) / n - 0.2) <= 3 * (0.2 * 0.8 / n) ** 0.5
    counts = pp.sample_by_key(twice, "id").groupBy("id").count().where("count != 2").count()
    assert counts == 0
    split = pp.split_train_test(ids.withColumnRenamed("id", "Input_id"))
    share = split.where("in_train").count() / n
    assert abs(share - 0.8) <= 3 * (0.16 / n) ** 0.5


@pytest.mark.parametrize("most_bytes", [pp.MOST_BROADCAST_BYTES, 0])
def test_join_labels_keeps_every_pair(spark, monkeypatch, most_bytes):
    monkeypatch.setattr(pp, "MOST_BROADCAST_BYTES", most_bytes)
    comments = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "y"), (None, "z"), ("c", None)], "id string, body string"
    )
    labels = spark.createDataFrame(
        [("a", 0, 0, 1), ("a", 0, 0, -1), ("c", 1, 1, 1), ("zz", 0, 0, 0), (None, 0, 0, 0)],
        "Input_id string, labeldem int, labelgop int, labeldjt int",
    )
    rows = pp.join_labels(comments, labels).collect()
    assert len(rows) == 5  # 2 copies x 2 labels of "a", plus "c"
    assert sorted(r.labeldjt for r in rows if r.Input_id == "a") == [-1, -1, 1, 1]


def test_hot_key_found_and_salted_join_equals_plain_join(spark):
    # One thread holds a third of the rows; others are small; some keys are null.
    rows = [(f"c{i}", "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"t{i % 50}")) for i in range(3000)]
    left = skew.with_row_key(spark.createDataFrame(rows, "cid string, link_id string"))
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2)] + [(f"t{i}", i) for i in range(0, 50, 2)], "id string, s_score int"
    )
    hot = skew.find_hot_keys(left.select("link_id"), "link_id", target_tasks=8)
    hot_rows = hot.collect()
    assert [r[0] for r in hot_rows] == ["hot"]
    assert 2 <= hot_rows[0][1] <= 8
    salted = skew.salted_join(left, right, "link_id", "id", hot, salt_by=[skew.ROW_KEY])
    plain = left.join(right, left["link_id"] == right["id"])
    cols = ["cid", "link_id", "id", "s_score"]
    assert sorted(map(tuple, salted.select(cols).collect())) == sorted(map(tuple, plain.select(cols).collect()))
    # The hot key's rows really are spread over several salts.
    spread = (
        left.join(hot, left["link_id"] == hot["__hot_key"])
        .select(F.pmod(F.xxhash64(skew.ROW_KEY), F.col("__salts")).alias("s"))
        .distinct()
        .count()
    )
    assert spread == hot_rows[0][1]


def test_row_keys_are_unique_for_exact_copies(spark):
    df = spark.createDataFrame([("a", "x")] * 50, "id string, body string").repartition(4)
    keyed = skew.with_row_key(df)
    assert keyed.select(skew.ROW_KEY).distinct().count() == 50


def test_project_comments_columns(spark):
    df = spark.createDataFrame([("i", "b", 5, "Texas", "t3_x", -2)], COMMENT_DDL)
    out = pp.project_comments(df)
    assert out.columns == ["body", "cid", "timestamp", "author_flair_text", "link_id", "c_score"]
    assert out.first().link_id == "x"


def test_latest_crawl_keeps_the_newest_copy(spark):
    # A third of the rows are copies of one comment; one later re-crawl edits it.
    rows = [("hot", "first", 10)] * 40 + [("hot", "edited", 20)] + [(f"c{i}", f"b{i}", 5) for i in range(80)]
    rows += [("tie", "a", 7), ("tie", "b", 7), ("nullbody", None, 3), ("nullbody", "x", 3)]
    df = spark.createDataFrame(rows, "id string, body string, retrieved_utc bigint")
    got = {r.id: (r.body, r.retrieved_utc) for r in pp.latest_crawl(df).collect()}
    assert got["hot"] == ("edited", 20)
    assert got["tie"] == ("b", 7)
    assert got["nullbody"] == ("x", 3)
    assert len(got) == 83


def test_uniform_keys_are_not_salted(spark):
    left = skew.with_row_key(spark.createDataFrame([(f"c{i}", f"t{i % 100}") for i in range(2000)],
                                                   "cid string, link_id string"))
    hot = skew.find_hot_keys(left.select("link_id"), "link_id", target_tasks=8)
    assert hot.count() == 0
    right = spark.createDataFrame([(f"t{i}", i) for i in range(100)], "id string, s_score int")
    joined = skew.salted_join(left, right, "link_id", "id", hot, salt_by=[skew.ROW_KEY])
    assert "__salt" not in joined.columns and joined.count() == 2000
