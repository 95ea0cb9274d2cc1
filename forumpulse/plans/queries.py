"""Every job of the engine as a function of (spark, data folder).

Each function reads ``comments.parquet``, ``submissions.parquet`` and
``comment_labels.parquet`` from the folder it is given and returns a lazy
DataFrame (model fitting and a few bounded lookups run eagerly while the
plan is built). The building blocks live in ``forumpulse.operators``; this
module wires them into the questions users ask.

Jobs that persist models write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date as epoch_to_date_expr
from forumpulse.functions.scalars import strip_link_prefix as strip_prefix_expr
from forumpulse.operators import calibration as cl
from forumpulse.operators import change_points as cp
from forumpulse.operators import drivers as dr
from forumpulse.operators import heads as hd
from forumpulse.operators import intervals as iv
from forumpulse.operators import prepare as pp
from forumpulse.operators import reply_trees as rt
from forumpulse.operators import reports as rp
from forumpulse.operators import text_jobs as tj
from forumpulse.operators import training as tr
from forumpulse.operators import vocabulary as vc
from forumpulse.operators.scored_table import ScoredTable
from forumpulse.operators.skew import ROW_KEY, spread, with_row_key
from forumpulse.operators.trending import ERROR, TermSummaries
from forumpulse.plans import scoring as sc
from forumpulse.sources.tables import ForumTables
from forumpulse.session import shared_folder
from forumpulse.sources.views import sql_over_views as run_sql_over_views


def model_set_path(spark: SparkSession, data_dir: str) -> str:
    """Stable model-set location for one input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_folder(spark, "models", digest)


# ---------------------------------------------------------------- sources

def scan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with their six required columns, checked."""
    return ForumTables(spark, data_dir).comments


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions with their three required columns, checked."""
    return ForumTables(spark, data_dir).submissions


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stance labels with their four required columns, checked."""
    return ForumTables(spark, data_dir).labels


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shares written in SQL over named stages (comments, submissions, labels, flagged)."""
    t = ForumTables(spark, data_dir)
    views = {
        "comments": t.comments,
        "submissions": t.submissions,
        "comment_labels": t.labels,
        "flagged": sc.fixed_head_flags(t.comments, t.submissions, t.labels),
    }
    query = """
        SELECT date_from_unix_date(CAST(floor(timestamp / 86400) AS INT)) AS Date,
               count(*) AS comments,
               avg(p_test) AS posprob,
               avg(n_test) AS negprob
        FROM flagged
        GROUP BY 1
    """
    return run_sql_over_views(spark, views, query)


# ---------------------------------------------------------------- row preparation

def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment columns renamed for scoring (cid, timestamp, c_score) with the thread prefix removed."""
    return pp.project_comments(ForumTables(spark, data_dir).comments)


def project_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission columns for the thread join (id, title, s_score)."""
    return pp.project_submissions(ForumTables(spark, data_dir).submissions)


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 target per head from labeldjt: positive for 1, negative for -1."""
    return pp.binarize_labels(ForumTables(spark, data_dir).labels)


def filter_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose stored body does not open with a quotation mark-up (&gt)."""
    return pp.filter_quotes(ForumTables(spark, data_dir).comments_all_columns)


def filter_sarcasm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose stored body does not contain the sarcasm mark /s."""
    return pp.filter_sarcasm(ForumTables(spark, data_dir).comments_all_columns)


def flag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's flair with state = 1 when it is exactly a US state name."""
    c = ForumTables(spark, data_dir).comments
    return pp.flag_state(c.select("id", "author_flair_text"))


def strip_link_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's thread id without its three-character type prefix."""
    c = ForumTables(spark, data_dir).comments
    return c.select("id", strip_prefix_expr("link_id").alias("link_id"))


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's UTC posting date."""
    c = ForumTables(spark, data_dir).comments
    return c.select("id", epoch_to_date_expr("created_utc").alias("Date"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 20% sample of comment ids (all rows of a kept id)."""
    return pp.sample_by_key(ForumTables(spark, data_dir).comments_all_columns, "id", 0.2, pp.DEFAULT_SEED)


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: every pair of a comment row and a label row with the same id."""
    t = ForumTables(spark, data_dir)
    return sc.labelled_comments(t.comments, t.labels).drop(ROW_KEY, pp.LABEL_KEY)


def join_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a projected comment and a submission row of its thread (hot threads salted)."""
    t = ForumTables(spark, data_dir)
    left = with_row_key(pp.project_comments(t.comments))
    joined = pp.join_submissions(left, pp.project_submissions(t.submissions), pp.hot_threads(t.comments))
    return joined.select("body", "cid", "timestamp", "author_flair_text", "link_id", "c_score", "id", "title", "s_score")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a repeatable 80/20 side decided by comment id."""
    t = ForumTables(spark, data_dir)
    rows = sc.labelled_comments(t.comments, t.labels)
    return pp.split_train_test(rows).select("Input_id", "body", "labeldjt", "in_train")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per value of each stance target, to judge class balance."""
    return rp.label_balance(ForumTables(spark, data_dir).labels)


# ---------------------------------------------------------------- text jobs

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased bodies with unified white space."""
    return tj.normalize_text(ForumTables(spark, data_dir).comments)


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised bodies without Markdown marks and link targets."""
    return tj.strip_markup(tj.normalize_text(ForumTables(spark, data_dir).comments))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bodies without bare web addresses."""
    return tj.strip_urls(tj.strip_markup(tj.normalize_text(ForumTables(spark, data_dir).comments)))


def _text_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment ids and bodies, spread over the cores."""
    return spread(ForumTables(spark, data_dir).comments.select("id", "body"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of every body, with positions."""
    return tj.tokenize(_text_input(spark, data_dir))


def split_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The punctuation-bounded clauses of every body, numbered."""
    return tj.split_clauses(_text_input(spark, data_dir))


def unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every body, with its position."""
    return tj.ngram_rows(_text_input(spark, data_dir), 1)


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adjacent word pair inside a clause, with its position."""
    return tj.ngram_rows(_text_input(spark, data_dir), 2)


def trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of three adjacent words inside a clause, with its position."""
    return tj.ngram_rows(_text_input(spark, data_dir), 3)


def comment_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment's unigrams, bigrams and trigrams: the model's input text."""
    return tj.comment_ngrams(_text_input(spark, data_dir))


def labelled_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus: grams and label of every labelled comment with a body."""
    t = ForumTables(spark, data_dir)
    return sc.labelled_grams(t.comments, t.labels).select("Input_id", "labeldjt", "grams")


def corpus_ngram_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency (at least 10) of every n-gram over all comment rows."""
    docs = tj.add_grams(_text_input(spark, data_dir).select("body"))
    return vc.document_frequency(docs, "grams", min_df=vc.DEFAULT_MIN_DF)


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct unigrams, bigrams and trigrams over the whole corpus."""
    docs = tj.add_grams_by_order(_text_input(spark, data_dir).select("body"))
    return vc.approx_distinct_ngrams(docs)


# ---------------------------------------------------------------- vocabulary and fixed heads

def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least 10 labelled comments, by document frequency then term, indexed."""
    t = ForumTables(spark, data_dir)
    return sc.fit_stance_vocabulary(t.comments, t.labels).to_df(spark)


def vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present vocabulary terms per labelled row (join_labels rows, repeats kept)."""
    t = ForumTables(spark, data_dir)
    rows = _stored_training_rows(t)
    vocab = vc.fit_vocabulary(rows)
    return vc.vectorize(rows, vocab.to_df(spark), key="Input_id")


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both fixed stand-in heads' probabilities for every scoreable, joinable comment."""
    t = ForumTables(spark, data_dir)
    return sc.fixed_head_scores(t.comments, t.submissions, t.labels)


def threshold_flags(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Scored comments with their thread's score and the positive / negative flags.

    Pass a fitted ``vocabulary`` to make several reports without fitting it again; all reports take one.
    """
    t = ForumTables(spark, data_dir)
    return sc.fixed_head_flags(t.comments, t.submissions, t.labels, vocabulary=vocabulary)


def extract_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability read back from each scored row's [1 - p, p] vector."""
    scores = score_comments(spark, data_dir)
    vectors = scores.select(
        "cid", array_to_vector(F.array(F.lit(1.0) - F.col("pos_probability"), F.col("pos_probability"))).alias("v")
    )
    return vectors.select("cid", hd.class_one_probability("v").alias("probability"))


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the fixed heads on labelled comments with a body."""
    t = ForumTables(spark, data_dir)
    rows = _stored_training_rows(t)
    vocab = vc.fit_vocabulary(rows)
    scored = tr.fixed_models(spark, vocab).score(rows, ["labeldjt"]).select(
        "pos_probability",
        "neg_probability",
        F.coalesce((F.col("labeldjt") == 1).cast("int"), F.lit(0)).alias("is_positive"),
        F.coalesce((F.col("labeldjt") == -1).cast("int"), F.lit(0)).alias("is_negative"),
    ).cache()
    try:
        out = []
        for head, score, label in (("positive", "pos_probability", "is_positive"),
                                   ("negative", "neg_probability", "is_negative")):
            auc, pos, neg = hd.exact_auc(scored, score, label)
            out.append((head, auc, pos, neg))
    finally:
        scored.unpersist()
    return spark.createDataFrame(out, "head STRING, auc DOUBLE, positives BIGINT, negatives BIGINT")


# ---------------------------------------------------------------- reports (fixed heads)

def sentiment_by_thread(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares per thread."""
    return rp.sentiment_by_thread(threshold_flags(spark, data_dir, vocabulary))


def sentiment_by_day(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares per UTC day of posting."""
    return rp.sentiment_by_day(threshold_flags(spark, data_dir, vocabulary))


def sentiment_by_state(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares per US state named in the author flair."""
    return rp.sentiment_by_state(threshold_flags(spark, data_dir, vocabulary))


def sentiment_by_comment_score(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares per comment vote score."""
    return rp.sentiment_by_comment_score(threshold_flags(spark, data_dir, vocabulary))


def sentiment_by_submission_score(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares per score of the thread's submission."""
    return rp.sentiment_by_submission_score(threshold_flags(spark, data_dir, vocabulary))


def sentiment_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares (and scored comments) per forum community."""
    t = ForumTables(spark, data_dir)
    flags = sc.fixed_head_flags(t.comments_all_columns, t.submissions, t.labels, keep=("community",))
    return rp.sentiment_by_community(flags)


def latest_crawl_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shares counting each comment once, in its newest crawl.

    The vocabulary comes from every labelled row, as for the other reports;
    only the scored rows are reduced to the newest crawl of each comment id.
    """
    t = ForumTables(spark, data_dir)
    flags = sc.newest_crawl_flags(t.comments_all_columns, t.submissions, t.labels)
    daily = rp.shares_by(flags, epoch_to_date_expr("timestamp").alias("Date"))
    return daily.select("Date", F.col("rows").alias("comments"), "posprob", "negprob")


def sentiment_by_state_and_day(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Daily positive and negative shares per US state flair."""
    return rp.sentiment_by_state_and_day(threshold_flags(spark, data_dir, vocabulary))


def sentiment_reports_fixed_heads(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """The five share reports in one table, from one aggregation."""
    return rp.all_reports(threshold_flags(spark, data_dir, vocabulary))


def top_negative_threads(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """The 20 threads with the highest negative share among threads with 50+ scored comments."""
    return rp.top_negative_threads(threshold_flags(spark, data_dir, vocabulary))


def preview_scored(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """The 20 flagged rows with the smallest comment ids, for a quick look."""
    return rp.preview(threshold_flags(spark, data_dir, vocabulary))


def threshold_sweep(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Share of comments each head flags at thresholds 0.05 to 0.95."""
    return rp.threshold_sweep(threshold_flags(spark, data_dir, vocabulary))


def probability_quantiles(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Approximate deciles of each head's probability."""
    return rp.probability_quantiles(threshold_flags(spark, data_dir, vocabulary))


def megathread_hourly_sentiment(spark: SparkSession, data_dir: str, thread: str | None = None) -> DataFrame:
    """Hourly shares in ``thread`` (id without prefix; default: the one with the most comments)."""
    t = ForumTables(spark, data_dir)
    thread = thread or sc.busiest_thread(t.comments)
    flags = sc.fixed_head_flags(
        t.comments, t.submissions, t.labels, comment_filter=F.col("link_id") == F.lit(thread)
    )
    return rp.hourly_shares(flags)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, scored comments with no vocabulary term at all."""
    t = ForumTables(spark, data_dir)
    vocab = sc.fit_stance_vocabulary(t.comments, t.labels)
    scored = sc.score_fixed_with_hits(sc.scoreable_rows(t.comments), vocab)
    joined = sc.attach_threads(scored, t.comments, t.submissions)
    return rp.coverage_by_day(joined)


def sampled_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shares from a 20% sample of comment ids joined to a 20% sample of thread ids."""
    t = ForumTables(spark, data_dir)
    vocab = sc.fit_stance_vocabulary(t.comments, t.labels)
    comments = pp.sample_by_key(t.comments, "id", 0.2, pp.DEFAULT_SEED)
    submissions = pp.sample_by_key(t.submissions, "id", 0.2, pp.DEFAULT_SEED)
    scored = sc.score_fixed(sc.scoreable_rows(comments), vocab)
    flags = sc.flag(sc.attach_threads(scored, comments, submissions))
    daily = rp.shares_by(flags, epoch_to_date_expr("timestamp").alias("Date"))
    return daily.select("Date", F.col("rows").alias("comments"), "posprob", "negprob")


def sentiment_drivers_by_day(
    spark: SparkSession, data_dir: str, models: tr.StanceModels | None = None, k: int = 20
) -> DataFrame:
    """The ``k`` words and phrases that pushed each day's scores furthest from the overall level, per head.

    Scores are those of the fixed stand-in heads, or of ``models``.
    """
    t = ForumTables(spark, data_dir)
    models = models or tr.fixed_models(spark, sc.fit_stance_vocabulary(t.comments, t.labels))
    scored = models.score(sc.scoreable_rows(t.comments), [ROW_KEY, "link_id", "timestamp", dr.term_indices().alias("terms")])
    rows = sc.attach_threads(scored, t.comments, t.submissions)
    return dr.top_drivers(dr.contributions(rows, models), k)


def opinion_change_points(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Periods of steady opinion, overall and per US state: where the daily shares really changed."""
    return cp.opinion_periods(threshold_flags(spark, data_dir, vocabulary))


def share_confidence_intervals(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """95% intervals for the shares per day, state and score, allowing for comments of one thread being alike."""
    columns = ["link_id", "timestamp", "author_flair_text", "c_score", "s_score", "p_test", "n_test"]
    return iv.share_intervals(tr.materialize(threshold_flags(spark, data_dir, vocabulary).select(columns))[0])


def scored_table(spark: SparkSession, data_dir: str, path: str, models: tr.StanceModels | None = None) -> ScoredTable:
    """The stored table of scored comments at ``path``; a new one gets ``models`` or the fixed stand-in heads."""
    t = ForumTables(spark, data_dir)
    return ScoredTable(spark, path, lambda: models or tr.fixed_models(spark, sc.fit_stance_vocabulary(t.comments, t.labels)))


def crawls(comments: DataFrame, days: int) -> Iterator[tuple[str, DataFrame]]:
    """The comments in runs of so many ``days`` of crawling, each with a name that stays the same as the table grows."""
    seconds = 86400 * days
    first, last = comments.agg(F.min("retrieved_utc"), F.max("retrieved_utc")).first()
    for number in range(first // seconds, last // seconds + 1) if first is not None else ():
        yield f"{days}-days-{number}", comments.where(F.col("retrieved_utc").between(number * seconds, (number + 1) * seconds - 1))


def refresh_scored_comments(
    spark: SparkSession, data_dir: str, path: str | None = None, days: int = 30, models: tr.StanceModels | None = None
) -> DataFrame:
    """Bring a stored table of scored comments up to date and return it: one row per comment, by its newest crawl.

    The comments table is taken in runs of so many ``days`` of crawling. A run that the table at ``path`` (default:
    a new table) already holds is not read or scored again. A new table gets ``models`` or the fixed stand-in heads.
    """
    t = ForumTables(spark, data_dir)
    table = scored_table(spark, data_dir, path or shared_folder(spark, "scored", uuid.uuid4().hex), models)
    for name, rows in crawls(t.comments_all_columns, days):
        table.take(name, rows)
    return table.current(t.submissions)


def trending_terms(
    spark: SparkSession, data_dir: str, path: str | None = None, days: int = 30, k: int = 20, error: float = ERROR
) -> DataFrame:
    """The ``k`` words and phrases that gained most from week to week.

    Brings the daily summaries at ``path`` (default: new ones) up to date, in runs of so many ``days`` of crawling,
    and answers from them. A run that they already hold is not read again. Shares may be too low by less than ``error``.
    """
    summaries = TermSummaries(spark, path or shared_folder(spark, "terms", uuid.uuid4().hex), error)
    for name, rows in crawls(ForumTables(spark, data_dir).comments_all_columns, days):
        summaries.take(name, rows)
    return summaries.weekly(k)


# ---------------------------------------------------------------- trained heads

def _training_rows(t: ForumTables) -> DataFrame:
    """Labelled comment rows with a body and their grams."""
    return sc.labelled_grams(t.comments, t.labels)


def _stored_training_rows(t: ForumTables) -> DataFrame:
    """The training rows, joined and cut into grams once for several uses."""
    return tr.materialize(_training_rows(t))[0]


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head and fold: rows on each side and the fold's AUC."""
    t = ForumTables(spark, data_dir)
    report = tr.cross_validated_training(_training_rows(t))
    return spark.createDataFrame(
        report.fold_metrics, "head STRING, fold INT, train_rows BIGINT, test_rows BIGINT, auc DOUBLE"
    )


def _split_head_weights(spark: SparkSession, data_dir: str, head: str) -> DataFrame:
    """Weights of one head fitted on the training share of labelled rows (vocabulary on all)."""
    labelled = _stored_training_rows(ForumTables(spark, data_dir))
    s = tr.TrainingSettings()
    vocab = vc.fit_vocabulary(labelled, "grams", s.min_df, s.max_terms)
    table = tr.feature_model(vocab).transform(tr.training_table(labelled, s)).where("in_train")
    return tr.head_weights(spark, vocab, tr.estimator(head, s).fit(table.select("features", head)))


def train_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-head weight per vocabulary term (and the intercept), fitted on the training share."""
    return _split_head_weights(spark, data_dir, "positive")


def train_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-head weight per vocabulary term (and the intercept), fitted on the training share."""
    return _split_head_weights(spark, data_dir, "negative")


def score_trained(t: ForumTables, models: tr.StanceModels) -> DataFrame:
    """Scoreable rows scored with trained heads (map-only), joined to their threads."""
    rows = sc.scoreable_rows(t.comments)
    scored = models.score(rows, keep=[ROW_KEY, *sc.SCORED_CARRY])
    return sc.attach_threads(scored, t.comments, t.submissions)


def daily_sentiment_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both heads on all labelled rows, score every joinable comment, report per UTC day."""
    t = ForumTables(spark, data_dir)
    models = tr.train_without_validation(_training_rows(t))
    flags = sc.flag(score_trained(t, models))
    return rp.sentiment_by_day(flags)


def sentiment_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated training, 20% samples of both inputs, scoring and the five reports."""
    t = ForumTables(spark, data_dir)
    report = tr.cross_validated_training(_training_rows(t))
    comments = pp.sample_by_key(t.comments, "id", 0.2, pp.DEFAULT_SEED)
    submissions = pp.sample_by_key(t.submissions, "id", 0.2, pp.DEFAULT_SEED)
    rows = sc.scoreable_rows(comments)
    scored = report.models.score(rows, keep=[ROW_KEY, *sc.SCORED_CARRY])
    flags = sc.flag(sc.attach_threads(scored, comments, submissions))
    return rp.all_reports(flags)


def _heldout_scores(t: ForumTables, models: tr.StanceModels) -> DataFrame:
    """Labelled rows that the heads were not trained on, with their probabilities."""
    return models.score(pp.split_train_test(_training_rows(t)).where("NOT in_train"), keep=["labeldjt"])


def labels_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled comment by each head, and whether heads trained on other comments clearly contradict its label."""
    return rp.contradicted_labels(tr.scores_by_other_folds(_training_rows(ForumTables(spark, data_dir))))


def topic_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shares for each labelled topic, from two heads per topic."""
    t = ForumTables(spark, data_dir)
    labels = {topic: f"label{topic}" for topic in ("dem", "gop", "djt")}
    labelled = sc.labelled_comments(t.comments, t.labels).where("body IS NOT NULL")
    models = tr.train_topics(tj.add_grams(spread(labelled.select("Input_id", "body", *labels.values()))), labels)
    # The heads share a vocabulary, so one feature vector serves them all.
    scored = models["djt"].features.transform(sc.scoreable_rows(t.comments)).select(ROW_KEY, "link_id", "timestamp", "features")
    for topic, heads in models.items():
        names = {"pos_probability": f"{topic}_pos", "neg_probability": f"{topic}_neg"}
        scored = heads.score_features(scored, keep=scored.columns).withColumnsRenamed(names)
    joined = sc.attach_threads(scored.drop("features"), t.comments, t.submissions)
    topics = F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.col(f"{topic}_pos").alias("pos_probability"), F.col(f"{topic}_neg").alias("neg_probability"))
        for topic in labels
    ])
    flags = hd.threshold_flags(joined.select("timestamp", F.inline(topics)))
    daily = rp.shares_by(flags, "topic", epoch_to_date_expr("timestamp").alias("Date"))
    return daily.select("topic", "Date", F.col("rows").alias("comments"), "posprob", "negprob")


# ---------------------------------------------------------------- people and replies

def author_stance_profile(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """Positive and negative shares per author with at least ``least`` scored comments."""
    t = ForumTables(spark, data_dir)
    flags = sc.fixed_head_flags(t.comments_all_columns, t.submissions, t.labels, keep=("author",))
    return rp.sentiment_by_author(flags, least)


def reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative shares of replies, by the flags of the comment they answer."""
    t = ForumTables(spark, data_dir)
    flags = sc.fixed_head_flags(t.comments_all_columns, t.submissions, t.labels, keep=("parent_id",))
    return rp.reply_sentiment(tr.materialize(flags.select("cid", "parent_id", "p_test", "n_test"))[0])


def reply_tree_sentiment(spark: SparkSession, data_dir: str, vocabulary: vc.Vocabulary | None = None) -> DataFrame:
    """Positive and negative shares over all replies below each comment, at any depth."""
    comments = ForumTables(spark, data_dir).comments_all_columns
    return rt.reply_tree_sentiment(threshold_flags(spark, data_dir, vocabulary), comments)


def debate_effect_on_authors(
    spark: SparkSession, data_dir: str, thread: str | None = None, vocabulary: vc.Vocabulary | None = None
) -> DataFrame:
    """Opinion before and after ``thread`` began (default: the busiest), of authors who joined it and of others."""
    t = ForumTables(spark, data_dir)
    thread = thread or sc.busiest_thread(t.comments)
    start = t.submissions_all_columns.where(F.col("id") == F.lit(thread)).agg(F.min("created_utc")).first()[0]
    flags = sc.fixed_head_flags(t.comments_all_columns, t.submissions, t.labels, vocabulary=vocabulary, keep=("author",))
    return rp.effect_on_authors(flags, thread, start)
