"""Sentiment reports over flagged comments.

Every report is a share of flagged rows per group: ``posprob`` is the share
with ``p_test = 1`` and ``negprob`` the share with ``n_test = 1`` (the two
are independent). Sums and counts are algebraic, so Spark's map-side partial
aggregation collapses even a megathread to one row per task before the
shuffle; no report needs salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.scalars import STATE_NAMES, epoch_to_date, is_state, share

REPORT_KEYS = ("thread", "day", "state", "comment_score", "submission_score")


def _shares(grouped) -> DataFrame:
    """Row count and both flag shares of each group."""
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        share("p_test").alias("posprob"),
        share("n_test").alias("negprob"),
    )


def shares_by(flags: DataFrame, *keys) -> DataFrame:
    """(keys..., rows, posprob, negprob)."""
    return _shares(flags.groupBy(*keys))


def sentiment_by_thread(flags: DataFrame) -> DataFrame:
    """(link_id, posprob, negprob)."""
    return shares_by(flags, "link_id").select("link_id", "posprob", "negprob")


def sentiment_by_day(flags: DataFrame) -> DataFrame:
    """(Date, posprob, negprob) per UTC day; null times form one group."""
    return shares_by(flags, epoch_to_date("timestamp").alias("Date")).select("Date", "posprob", "negprob")


def state_rows(flags: DataFrame, names=STATE_NAMES) -> DataFrame:
    """Flagged rows whose flair is exactly one of the state names."""
    return flags.where(is_state("author_flair_text", names) == 1)


def sentiment_by_state(flags: DataFrame, names=STATE_NAMES) -> DataFrame:
    """(author_flair_text, posprob, negprob) for state flairs only."""
    return shares_by(state_rows(flags, names), "author_flair_text").select(
        "author_flair_text", "posprob", "negprob"
    )


def sentiment_by_comment_score(flags: DataFrame) -> DataFrame:
    """(c_score, posprob, negprob)."""
    return shares_by(flags, "c_score").select("c_score", "posprob", "negprob")


def sentiment_by_submission_score(flags: DataFrame) -> DataFrame:
    """(s_score, posprob, negprob); each comment counts once per submission row."""
    return shares_by(flags, "s_score").select("s_score", "posprob", "negprob")


def sentiment_by_community(flags: DataFrame) -> DataFrame:
    """(community, comments, posprob, negprob) per forum community."""
    return shares_by(flags, "community").select(
        "community", F.col("rows").alias("comments"), "posprob", "negprob"
    )


def sentiment_by_state_and_day(flags: DataFrame, names=STATE_NAMES) -> DataFrame:
    """(author_flair_text, Date, comments, posprob, negprob) for state flairs."""
    return shares_by(
        state_rows(flags, names), "author_flair_text", epoch_to_date("timestamp").alias("Date")
    ).select("author_flair_text", "Date", F.col("rows").alias("comments"), "posprob", "negprob")


def all_reports(flags: DataFrame, names=STATE_NAMES) -> DataFrame:
    """The five reports in one table: (report, group_value, rows, posprob, negprob).

    One scan and one shuffle: the five keys are grouping sets of a single
    aggregation. Keys become text (dates as yyyy-MM-dd, scores as decimal
    integers); a null key is its own group.
    """
    keyed = flags.select(
        F.col("link_id").alias("k_thread"),
        epoch_to_date("timestamp").cast("string").alias("k_day"),
        F.when(is_state("author_flair_text", names) == 1, F.col("author_flair_text")).alias("k_state"),
        F.col("c_score").cast("string").alias("k_comment_score"),
        F.col("s_score").cast("string").alias("k_submission_score"),
        "p_test",
        "n_test",
    )
    cols = ["k_thread", "k_day", "k_state", "k_comment_score", "k_submission_score"]
    sets = [[c] for c in cols]
    agg = keyed.groupingSets(sets, *cols).agg(
        F.grouping_id(*cols).alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        share("p_test").alias("posprob"),
        share("n_test").alias("negprob"),
    )
    # grouping_id sets the bit of every column *not* in the set (first column = highest bit).
    width = len(cols)
    report = None
    group_value = None
    for i, (name, col) in enumerate(zip(REPORT_KEYS, cols)):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        report = (F.when(F.col("gid") == gid, F.lit(name)) if report is None
                  else report.when(F.col("gid") == gid, F.lit(name)))
        group_value = (F.when(F.col("gid") == gid, F.col(col)) if group_value is None
                       else group_value.when(F.col("gid") == gid, F.col(col)))
    out = agg.select(report.alias("report"), group_value.alias("group_value"), "rows", "posprob", "negprob")
    # Rows without a state flair form a null group in the state set; they are not a state.
    return out.where(~((F.col("report") == "state") & F.col("group_value").isNull()))


def top_negative_threads(flags: DataFrame, min_comments: int = 50, k: int = 20) -> DataFrame:
    """The k threads with the highest negative share among threads with enough comments."""
    threads = shares_by(flags, "link_id").where(F.col("rows") >= F.lit(min_comments))
    order = [F.desc("negprob"), F.desc("rows"), F.asc("link_id")]
    top = threads.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "link_id",
        F.col("rows").alias("comments"),
        "posprob",
        "negprob",
    )


def hourly_shares(flags: DataFrame) -> DataFrame:
    """(hour_start, comments, posprob, negprob) per UTC hour of posting; null times left out."""
    hour = F.timestamp_seconds(F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(3600)))
    return shares_by(flags.where(F.col("timestamp").isNotNull()), hour.alias("hour_start")).select(
        "hour_start", F.col("rows").alias("comments"), "posprob", "negprob"
    )


def threshold_sweep(flags: DataFrame, steps: int = 20) -> DataFrame:
    """(head, threshold, flagged, share) for thresholds k/steps, k = 1..steps-1, in one pass.

    Without scored rows every share is null."""
    heads = (("positive", "pos_probability"), ("negative", "neg_probability"))
    thresholds = [k / steps for k in range(1, steps)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for head, col in heads:
        for k, t in enumerate(thresholds, start=1):
            aggs.append(F.sum((F.col(col) > F.lit(t)).cast("long")).alias(f"{head}_{k}"))
    wide = flags.agg(*aggs)
    entries = [
        F.struct(F.lit(head).alias("head"), F.lit(t).alias("threshold"),
                 F.coalesce(F.col(f"{head}_{k}"), F.lit(0)).alias("flagged"))
        for head, _ in heads
        for k, t in enumerate(thresholds, start=1)
    ]
    long = wide.select("n", F.explode(F.array(*entries)).alias("e"))
    return long.select(
        F.col("e.head").alias("head"),
        F.col("e.threshold").alias("threshold"),
        F.col("e.flagged").cast("long").alias("flagged"),
        F.try_divide("e.flagged", "n").cast("double").alias("share"),
    )


def probability_quantiles(flags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(head, quantile, probability): approximate deciles of each head's probability.

    ``percentile_approx`` with accuracy 10000 bounds the rank error by 1e-4.
    """
    qs = [k / 10 for k in range(1, 10)]
    wide = flags.agg(
        F.percentile_approx("pos_probability", qs, accuracy).alias("positive"),
        F.percentile_approx("neg_probability", qs, accuracy).alias("negative"),
    )
    entries = [
        F.struct(F.lit(head).alias("head"), F.lit(q).alias("quantile"), F.col(head).getItem(i).alias("probability"))
        for head in ("positive", "negative")
        for i, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.head", "e.quantile", "e.probability")


def coverage_by_day(scored: DataFrame) -> DataFrame:
    """(Date, rows, uncovered, share): scored rows with no vocabulary term, per UTC day."""
    grouped = scored.groupBy(epoch_to_date("timestamp").alias("Date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("hits") == 0).cast("long")).alias("uncovered"),
    )
    return grouped.select("Date", "rows", "uncovered", (F.col("uncovered") / F.col("rows")).cast("double").alias("share"))


def label_balance(labels: DataFrame, targets=("labeldem", "labelgop", "labeldjt")) -> DataFrame:
    """(target, value, rows, share) per stance target and label value, null included."""
    pairs = labels.select(
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in targets])).alias("p")
    ).select("p.target", "p.value")
    counted = pairs.groupBy("target", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("target"))
    return counted.select("target", "value", "rows", (F.col("rows") / total).cast("double").alias("share"))


def preview(flags: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the smallest cid (binary order).

    Rows sharing a cid are ordered by their other columns, so the preview is
    the same on every run. A top-n keeps at most n rows per task.
    """
    return flags.orderBy("cid", *[F.asc_nulls_first(c) for c in flags.columns if c != "cid"]).limit(n)


def sentiment_by_author(flags: DataFrame, least: int = 10) -> DataFrame:
    """(author, comments, posprob, negprob) of authors with ``least`` rows or more; deleted accounts are left out."""
    known = flags.where(~F.col("author").eqNullSafe("[deleted]"))
    return shares_by(known, "author").where(F.col("rows") >= least).select(
        "author", F.col("rows").alias("comments"), "posprob", "negprob"
    )


def reply_sentiment(flags: DataFrame) -> DataFrame:
    """(parent_p_test, parent_n_test, replies, posprob, negprob) over all pairs of a reply and its parent.

    ``flags`` has cid, parent_id and both flags. Replies are summed up per parent and copies of a parent per
    flag before they meet, so a comment with very many replies is one row in the join.
    """
    replies = flags.where(F.col("parent_id").startswith("t1_")).groupBy(F.expr("substring(parent_id, 4)").alias("cid")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("p_test").alias("positive"), F.sum("n_test").alias("negative")
    )
    parents = flags.groupBy("cid", F.col("p_test").alias("parent_p_test"), F.col("n_test").alias("parent_n_test")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    pairs = F.sum(F.col("rows") * F.col("copies"))
    return parents.join(replies, "cid").groupBy("parent_p_test", "parent_n_test").agg(
        pairs.alias("replies"),
        (F.sum(F.col("positive") * F.col("copies")) / pairs).alias("posprob"),
        (F.sum(F.col("negative") * F.col("copies")) / pairs).alias("negprob"),
    )


def effect_on_authors(flags: DataFrame, thread: str | None, start: int | None) -> DataFrame:
    """(took_part, period, authors, posprob, negprob): opinion outside ``thread`` before and after ``start``.

    ``flags`` has author, link_id, timestamp and both flags. Only authors with rows in both periods count, each
    with the same weight. Deleted authors are left out. A row without a time counts as after.
    """
    outside = ~F.col("link_id").eqNullSafe(F.lit(thread))
    early = F.coalesce(F.col("timestamp") < F.lit(start), F.lit(False))
    sums = [F.max(~outside).alias("took_part")]
    for period, when in (("before", outside & early), ("after", outside & ~early)):
        sums += [F.count_if(when).alias(period)]
        sums += [F.sum(F.when(when, F.col(flag)).otherwise(0)).alias(f"{period}_{flag}") for flag in ("p_test", "n_test")]
    authors = flags.where("author != '[deleted]'").groupBy("author").agg(*sums).where("before > 0 AND after > 0")
    periods = F.array(*[
        F.struct(F.lit(p).alias("period"), F.expr(f"try_divide({p}_p_test, {p})").alias("positive"),
                 F.expr(f"try_divide({p}_n_test, {p})").alias("negative"))
        for p in ("before", "after")
    ])
    return authors.select("took_part", F.inline(periods)).groupBy("took_part", "period").agg(
        F.count(F.lit(1)).alias("authors"), F.avg("positive").alias("posprob"), F.avg("negative").alias("negprob"))


def flag_quality(scored: DataFrame, label: str = "labeldjt") -> DataFrame:
    """Precision and recall per head at thresholds 0.05 to 0.95; one row each, also without input."""
    heads = {"positive": ("pos_probability", 1), "negative": ("neg_probability", -1)}
    steps = [k / 20 for k in range(1, 20)]
    counts, rows = [F.count(F.lit(1)).alias("rows")], []
    for head, (probability, value) in heads.items():
        case = F.col(label).eqNullSafe(value)
        counts.append(F.count_if(case).alias(f"{head}_cases"))
        for k, t in enumerate(steps):
            above = F.col(probability) > t
            counts += [F.count_if(above).alias(f"{head}_flagged_{k}"), F.count_if(above & case).alias(f"{head}_hits_{k}")]
            rows.append(F.struct(
                F.lit(head).alias("head"), F.lit(t).alias("threshold"), F.col("rows"), F.col(f"{head}_cases").alias("cases"),
                F.col(f"{head}_flagged_{k}").alias("flagged"), F.col(f"{head}_hits_{k}").alias("hits")))
    return scored.agg(*counts).select(F.inline(F.array(*rows))).select(
        "*", F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "cases").alias("recall")
    )


def contradicted_labels(scored: DataFrame) -> DataFrame:
    """One row per head and labelled row: probability, and ``suspect`` where it contradicts the label.

    A true case is suspect if it scores below the mean of all other rows, another row if it scores above
    the mean of the true cases. Without rows to take a mean of, none is.
    """
    heads = F.array(*[
        F.struct(F.lit(head).alias("head"), F.col(f"{head[:3]}_probability").alias("probability"), F.col("labeldjt").eqNullSafe(value).alias("case"))
        for head, value in (("positive", 1), ("negative", -1))
    ])
    rows = scored.select("Input_id", "body", "labeldjt", F.inline(heads))
    means = rows.groupBy("head").agg(F.avg(F.when(F.col("case"), F.col("probability"))).alias("of_cases"),
                                     F.avg(F.when(~F.col("case"), F.col("probability"))).alias("of_others"))
    against = F.when(F.col("case"), F.col("probability") < F.col("of_others")).otherwise(F.col("probability") > F.col("of_cases"))
    return rows.join(F.broadcast(means), "head").select(  # two rows
        "head", "Input_id", "body", "labeldjt", "probability", F.coalesce(against, F.lit(False)).alias("suspect"))
