"""Row-level preparation: projections, filters, label targets, samples and joins.

All of these are narrow except the two joins, which shuffle on their keys
(or broadcast a side when Spark's size estimate allows it) and salt hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.scalars import (
    STATE_NAMES,
    is_state,
    salted_hash32,
    strip_link_prefix,
)
from forumpulse.operators.skew import ROW_KEY, find_hot_keys, salted_join

LABEL_KEY = "label_key"
QUOTE_MARK = "&gt"
SARCASM_MARK = "/s"
DEFAULT_SEED = 42
HASH_BUCKETS = 10000
# Tables up to this size are sent to every executor; a row counts its text and ROW_BYTES.
MOST_BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64


def project_comments(comments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(body, cid, timestamp, author_flair_text, link_id without prefix, c_score),
    plus the comment columns named in ``keep``."""
    extra = [ROW_KEY] if ROW_KEY in comments.columns else []
    extra += list(keep)
    return comments.select(
        "body",
        F.col("id").alias("cid"),
        F.col("created_utc").alias("timestamp"),
        "author_flair_text",
        strip_link_prefix("link_id").alias("link_id"),
        F.col("score").alias("c_score"),
        *extra,
    )


def project_submissions(submissions: DataFrame) -> DataFrame:
    """(id, title, s_score)."""
    return submissions.select("id", "title", F.col("score").alias("s_score"))


def filter_quotes(comments: DataFrame, body: str = "body") -> DataFrame:
    """Drop rows whose stored body begins with ``&gt`` (a quoted reply); null bodies stay."""
    return comments.where(~F.coalesce(F.col(body).startswith(QUOTE_MARK), F.lit(False)))


def filter_sarcasm(comments: DataFrame, body: str = "body") -> DataFrame:
    """Drop rows whose stored body contains ``/s`` anywhere; null bodies stay."""
    return comments.where(~F.coalesce(F.col(body).contains(SARCASM_MARK), F.lit(False)))


def scoreable(comments: DataFrame, body: str = "body", drop_quotes: bool = True, drop_sarcasm: bool = True) -> DataFrame:
    """Rows the classifier scores: a body that is present and, unless switched off, neither a quote nor sarcastic."""
    rows = comments.where(F.col(body).isNotNull())
    rows = filter_quotes(rows, body) if drop_quotes else rows
    return filter_sarcasm(rows, body) if drop_sarcasm else rows


def flag_state(df: DataFrame, names=STATE_NAMES) -> DataFrame:
    """Add ``state``: 1 when author_flair_text is exactly a state name, else 0."""
    return df.withColumn("state", is_state("author_flair_text", names))


def latest_crawl(comments: DataFrame, crawl_time: str = "retrieved_utc") -> DataFrame:
    """Keep one row per comment id: the newest crawl, ties broken by the other columns.

    A ``max`` over a struct led by the crawl time is algebraic, so map-side
    partial aggregation collapses even an id whose copies are a large share of
    all rows before the shuffle.
    """
    others = [c for c in comments.columns if c not in ("id", crawl_time)]
    newest = F.max(F.struct(F.col(crawl_time), *[F.col(c) for c in others])).alias("newest")
    return comments.groupBy("id").agg(newest).select(
        "id", *[F.col(f"newest.{c}").alias(c) for c in [crawl_time, *others]]
    ).select(*comments.columns)


def binarize_labels(
    labels: DataFrame,
    label_col: str = "labeldjt",
    positive_value: int = 1,
    negative_value: int = -1,
) -> DataFrame:
    """(Input_id, labeldjt, positive, negative): one 0/1 target per head.

    Null labels and codes other than the two values give 0 for both heads.
    """
    label = F.col(label_col)
    return labels.select(
        "Input_id",
        label.alias("labeldjt"),
        F.coalesce((label == positive_value).cast("int"), F.lit(0)).alias("positive"),
        F.coalesce((label == negative_value).cast("int"), F.lit(0)).alias("negative"),
    )


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each distinct key with probability ``fraction``, decided by key and seed alone.

    Every row of a kept key is kept, and the choice does not depend on
    partitioning, so reruns and retries give the same rows.
    """
    threshold = int(round(fraction * HASH_BUCKETS))
    bucket = F.pmod(salted_hash32(f"sample{seed}", key), F.lit(HASH_BUCKETS))
    return df.where(bucket < threshold)


def train_flag(key: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED):
    """Boolean column: True when the key falls on the training side of the split."""
    threshold = int(round(train_fraction * HASH_BUCKETS))
    bucket = F.pmod(salted_hash32(f"split{seed}", key), F.lit(HASH_BUCKETS))
    return bucket < threshold


def fold_of(key: str, folds: int = 5, seed: int = DEFAULT_SEED):
    """Fold number in [0, folds) decided by key and seed."""
    return F.pmod(salted_hash32(f"fold{seed}", key), F.lit(folds)).cast("int")


def draw_by_weight(rows: DataFrame, weight: str, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` rows drawn one after another without replacement, each with chance weight / weight left, and their ``draw`` from 1.

    Each row gets an exponential waiting time at the rate of its weight, from a hash of ``key`` and ``seed``; the
    first to arrive are drawn. So tasks keep their own first ``n`` rows, and neither order nor partitioning matters.
    Rows without a positive weight are never drawn.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    waiting = F.try_divide(-F.log(chance), F.col(weight))
    drawn = rows.where(F.col(weight) > 0).withColumn("waiting", waiting).orderBy("waiting", key).limit(n)
    # At most n rows are left, so one task can number them.
    return drawn.withColumn("draw", F.row_number().over(Window.orderBy("waiting", key))).drop("waiting")


def split_train_test(labelled: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``in_train``; all rows of one Input_id land on the same side."""
    return labelled.withColumn("in_train", train_flag("Input_id", train_fraction, seed))


def fit_to_broadcast(table: DataFrame, key: str) -> bool:
    """Whether ``table``, a text ``key`` and a few numbers a row, is small enough to send to every executor."""
    size = table.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + ROW_BYTES)).first()[0]
    return (size or 0) <= MOST_BROADCAST_BYTES


def join_labels(comments: DataFrame, labels: DataFrame, target_tasks: int | None = None) -> DataFrame:
    """Pair each comments row with each label row of the same id; nothing is deduplicated.

    Output (body, labeldem, labelgop, labeldjt, Input_id), plus ``row_key``
    when the comments carry one and ``label_key`` when the labels carry one
    (together they identify a pair). Labels are made by hand and mostly few: measured to be small, they are
    broadcast, and no comment moves. Otherwise both sides are shuffled, with hot comment ids salted.
    """
    left = comments.select("id", "body", *([ROW_KEY] if ROW_KEY in comments.columns else []))
    label_extra = [LABEL_KEY] if LABEL_KEY in labels.columns else []
    right = labels.select("Input_id", "labeldem", "labelgop", "labeldjt", *label_extra)
    if fit_to_broadcast(labels, "Input_id"):
        joined = left.join(F.broadcast(right), left["id"] == right["Input_id"])
    elif ROW_KEY in left.columns:
        hot = find_hot_keys(left.select("id"), "id", target_tasks)
        joined = salted_join(left, right, "id", "Input_id", hot, salt_by=[ROW_KEY])
    else:
        joined = left.join(right, left["id"] == right["Input_id"], "inner")
    extra = ([ROW_KEY] if ROW_KEY in left.columns else []) + label_extra
    return joined.select("body", "labeldem", "labelgop", "labeldjt", "Input_id", *extra)


def join_submissions(
    comments: DataFrame,
    submissions: DataFrame,
    hot_threads: DataFrame | None = None,
) -> DataFrame:
    """Pair each projected comment with each submission row of its thread.

    ``comments`` are ``project_comments`` rows (optionally with more columns,
    such as scores), ``submissions`` are ``project_submissions`` rows. Hot
    threads (from ``find_hot_keys`` on the comments' link_id) are salted by
    ``row_key``; without a row key the join is a plain equi-join.
    """
    if hot_threads is not None and ROW_KEY in comments.columns:
        return salted_join(comments, submissions, "link_id", "id", hot_threads, salt_by=[ROW_KEY])
    return comments.join(submissions, comments["link_id"] == submissions["id"], "inner")


def hot_threads(comments: DataFrame, target_tasks: int | None = None) -> DataFrame:
    """Threads (link_id without prefix) holding more than one task's share of comments."""
    keys = comments.select(strip_link_prefix("link_id").alias("link_id"))
    return find_hot_keys(keys, "link_id", target_tasks)
