"""Periods of steady opinion: where a series of daily shares really changes.

Days are few however many comments there are, so Spark sums up comments per series and day, and each series is
then cut by dynamic programming within one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.scalars import epoch_to_date, is_state

PENALTY = 4.0
_EQUAL = 1e-9
_PERIODS = "series STRING, head STRING, first_date DATE, last_date DATE, comments BIGINT, share DOUBLE"


def steady_periods(rows: np.ndarray, flagged: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """(first, last) places of the periods into which consecutive days are cut.

    Minimises the squared distance of the days from their period's share, each weighted by its rows, plus ``penalty`` times the
    log of the number of days times the noise for every period. The noise is judged from neighbouring days. Equal
    solutions go to fewer periods, then to earlier cuts.
    """
    n, share = len(rows), flagged / rows
    noise = np.mean(np.diff(share) ** 2 / (1 / rows[1:] + 1 / rows[:-1])) if n > 1 else 0.0
    each = penalty * np.log(n) * noise
    centred = share - flagged.sum() / rows.sum()
    sums = np.zeros((3, n + 1))
    np.cumsum([rows, rows * centred, rows * centred ** 2], axis=1, out=sums[:, 1:])
    cost, periods, after = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for first in range(n - 1, -1, -1):
        weight, total, squares = sums[:, first + 1:] - sums[:, first: first + 1]
        whole = np.maximum(squares - total ** 2 / weight, 0.0) + each + cost[first + 1:]
        best = np.flatnonzero(whole <= whole.min() + _EQUAL)
        chosen = best[np.argmin(periods[first + 1 + best])]
        cost[first], after[first], periods[first] = whole[chosen], first + 1 + chosen, periods[first + 1 + chosen] + 1
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(after[cuts[-1]])
    return [(a, b - 1) for a, b in zip(cuts, cuts[1:])]


def opinion_periods(flags: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(series, head, first_date, last_date, comments, share) for all comments and for each US state flair."""
    series = F.when(is_state("author_flair_text") == 1, F.array(F.lit("all"), "author_flair_text")).otherwise(F.array(F.lit("all")))
    days = flags.where(F.col("timestamp").isNotNull()).select(
        F.explode(series).alias("series"), epoch_to_date("timestamp").alias("Date"), "p_test", "n_test"
    ).groupBy("series", "Date").agg(F.count(F.lit(1)).alias("rows"), F.sum("p_test").alias("positive"), F.sum("n_test").alias("negative"))
    heads = F.array(*[F.struct(F.lit(h).alias("head"), F.col(h).alias("flagged")) for h in ("positive", "negative")])

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date")
        rows, flagged, dates = days["rows"].to_numpy(), days["flagged"].to_numpy(), days["Date"].to_list()
        out = [(days["series"].iloc[0], days["head"].iloc[0], dates[a], dates[b], rows[a: b + 1].sum(), flagged[a: b + 1].sum() / rows[a: b + 1].sum())
               for a, b in steady_periods(rows.astype(float), flagged.astype(float), penalty)]
        return pd.DataFrame(out, columns=[c.split()[0] for c in _PERIODS.split(", ")])

    return days.select("series", "Date", "rows", F.inline(heads)).groupBy("series", "head").applyInPandas(cut, _PERIODS)
