"""The scoring plan: comments in, flagged comments out.

::

    comments ─ filter (body present, not a quote, not sarcastic)
             ─ row_key ─ grams ─ score                                   [map side]
             ─ join submissions on thread, hot threads salted            [narrow rows]
             ─ thresholds ─ reports

In scoring, the comment text never crosses a shuffle: it is turned into grams and scores
inside the scan's tasks, and only narrow rows move afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.scalars import strip_link_prefix
from forumpulse.operators import heads as hd
from forumpulse.operators import prepare as pp
from forumpulse.operators.drivers import term_indices
from forumpulse.operators.skew import ROW_KEY, spread, with_row_key
from forumpulse.operators.text_jobs import add_grams
from forumpulse.operators.training import fixed_models
from forumpulse.operators.vocabulary import DEFAULT_MAX_TERMS, DEFAULT_MIN_DF, Vocabulary, fit_vocabulary

SCORED_CARRY = ["cid", "timestamp", "author_flair_text", "link_id", "c_score"]
FLAG_COLUMNS = [
    "cid", "link_id", "timestamp", "author_flair_text", "c_score", "s_score",
    "pos_probability", "neg_probability", "p_test", "n_test",
]


@dataclass
class ScoringSettings:
    min_df: int = DEFAULT_MIN_DF
    max_terms: int = DEFAULT_MAX_TERMS
    positive_threshold: float = hd.POSITIVE_THRESHOLD
    negative_threshold: float = hd.NEGATIVE_THRESHOLD
    target_tasks: int | None = None


def labelled_comments(comments: DataFrame, labels: DataFrame, target_tasks: int | None = None) -> DataFrame:
    """join_labels rows; ``row_key`` (comments scan) and ``label_key`` (labels scan)
    together identify each pair, exact copies included."""
    keyed_labels = with_row_key(labels, pp.LABEL_KEY)
    return pp.join_labels(with_row_key(comments.select("id", "body")), keyed_labels, target_tasks)


LABELLED_KEYS = [ROW_KEY, pp.LABEL_KEY]


def labelled_grams(comments: DataFrame, labels: DataFrame, target_tasks: int | None = None) -> DataFrame:
    """Labelled rows with a body: (Input_id, labeldjt, body, row_key, label_key, grams)."""
    rows = labelled_comments(comments, labels, target_tasks).where(F.col("body").isNotNull())
    return add_grams(spread(rows.select("Input_id", "labeldjt", "body", *LABELLED_KEYS)))


def fit_stance_vocabulary(
    comments: DataFrame, labels: DataFrame, settings: ScoringSettings | None = None
) -> Vocabulary:
    """Vocabulary over all labelled comment rows (repeats count as separate documents)."""
    s = settings or ScoringSettings()
    docs = add_grams(spread(labelled_comments(comments, labels, s.target_tasks).select("body")))
    return fit_vocabulary(docs, "grams", s.min_df, s.max_terms)


def scoreable_rows(
    comments: DataFrame, comment_filter: Column | None = None, keep: tuple[str, ...] = (),
    drop_quotes: bool = True, drop_sarcasm: bool = True,
) -> DataFrame:
    """Projected, filtered comment rows with a row key and their grams (plus ``keep`` columns)."""
    rows = pp.scoreable(pp.project_comments(comments, keep), drop_quotes=drop_quotes, drop_sarcasm=drop_sarcasm)
    if comment_filter is not None:
        rows = rows.where(comment_filter)
    return add_grams(spread(with_row_key(rows)))


def score_fixed(rows: DataFrame, vocabulary: Vocabulary, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores of the fixed stand-in heads for ``scoreable_rows`` output."""
    return fixed_models(rows.sparkSession, vocabulary).score(rows, [ROW_KEY, *SCORED_CARRY, *keep])


def score_fixed_with_hits(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``score_fixed`` plus ``hits``: the number of distinct vocabulary terms in the row."""
    models = fixed_models(rows.sparkSession, vocabulary)
    return models.score(rows, [ROW_KEY, *SCORED_CARRY, F.size(term_indices()).cast("long").alias("hits")])


def attach_threads(
    scored: DataFrame,
    comments: DataFrame,
    submissions: DataFrame,
    target_tasks: int | None = None,
) -> DataFrame:
    """Join scored comment rows with their thread's submission rows (hot threads salted)."""
    hot = pp.hot_threads(comments, target_tasks)
    return pp.join_submissions(scored, pp.project_submissions(submissions), hot)


def flag(joined: DataFrame, settings: ScoringSettings | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Threshold both heads' probabilities and keep the flagged-row columns."""
    s = settings or ScoringSettings()
    flagged = hd.threshold_flags(joined, s.positive_threshold, s.negative_threshold)
    return flagged.select(*FLAG_COLUMNS, *keep)


def fixed_head_flags(
    comments: DataFrame,
    submissions: DataFrame,
    labels: DataFrame,
    settings: ScoringSettings | None = None,
    vocabulary: Vocabulary | None = None,
    comment_filter: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """threshold_flags rows scored with the fixed stand-in heads over the fitted vocabulary.

    ``keep`` names further comment columns to carry through (for other report keys).
    """
    s = settings or ScoringSettings()
    vocab = vocabulary or fit_stance_vocabulary(comments, labels, s)
    scored = score_fixed(scoreable_rows(comments, comment_filter, keep), vocab, keep)
    return flag(attach_threads(scored, comments, submissions, s.target_tasks), s, keep)


def newest_crawl_flags(comments: DataFrame, submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """``fixed_head_flags`` rows of each comment id's newest crawl (highest retrieved_utc) only.

    Every crawl is scored where it is read. The newest is then chosen among narrow rows, by a ``max`` that
    tasks compute in part before the shuffle. Ties go to the greatest SHA-256 of the body, then to the other
    columns. A comment whose newest crawl is not scoreable has no row.
    """
    body = F.col("body")
    wanted = body.isNotNull() & ~body.startswith(pp.QUOTE_MARK) & ~body.contains(pp.SARCASM_MARK)
    others = ["author", "community", "parent_id"]
    rows = with_row_key(pp.project_comments(comments, ("retrieved_utc", *others)))
    rows = rows.withColumns({"wanted": F.coalesce(wanted, F.lit(False)), "body_hash": F.sha2(body, 256)})
    kept = ("retrieved_utc", "body_hash", *others, "wanted")
    scored = score_fixed(add_grams(spread(rows)), fit_stance_vocabulary(comments, labels), kept)
    order = ["retrieved_utc", "body_hash", "timestamp", "author_flair_text", "link_id", "c_score", *others]
    newest = scored.groupBy("cid").agg(
        F.max(F.struct(*order, ROW_KEY, "wanted", "pos_probability", "neg_probability")).alias("newest"))
    return flag(attach_threads(newest.select("cid", "newest.*").where("wanted"), comments, submissions))


def fixed_head_scores(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame, settings: ScoringSettings | None = None
) -> DataFrame:
    """score_comments rows: (cid, link_id, pos_probability, neg_probability)."""
    flags = fixed_head_flags(comments, submissions, labels, settings)
    return flags.select("cid", "link_id", "pos_probability", "neg_probability")


def busiest_thread(comments: DataFrame) -> str | None:
    """The thread (link_id without prefix) with the most comment rows; ties to the smallest.

    A grouped count over one narrow column, then a top-1: partial aggregation
    keeps the shuffle to one row per thread and task.
    """
    counts = (
        comments.select(strip_link_prefix("link_id").alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("t")
        .count()
    )
    top = counts.orderBy(F.desc("count"), F.asc("t")).limit(1).collect()
    return top[0]["t"] if top else None
