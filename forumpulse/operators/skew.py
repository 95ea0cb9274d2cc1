"""Skew-safe equi-joins.

One join key may hold a large share of all rows: a live-debate megathread
holds about a tenth of all comments, and repeated crawls can pile copies of
one comment onto a single id. A plain shuffle join sends every row of such a
key to one task. ``salted_join`` spreads each hot key of the large side over
several salt values and copies the matching rows of the other side once per
salt, so every task gets a bounded slice.

Hot keys are found by an exact count per key, of which only keys and partial
counts are shuffled. The hot-key table has at most ``target_tasks`` rows by
construction (a hot key holds more than ``1 / target_tasks`` of the rows), so
broadcasting it is always safe. Adaptive query execution stays on as a
second line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KEY = "row_key"
SPREAD_SETTING = "spark.forumpulse.spreadPartitions"
_HOT_KEY = "__hot_key"
_SALTS = "__salts"
_SALT = "__salt"


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Attach a unique 64-bit key to every row, exact copies included.

    Apply it directly on a scan (filters may sit between): the key is then a
    function of file split and row position, so a recomputed task after an
    executor loss reproduces the same keys. Downstream stages carry the key
    as data.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` tasks, so that work on its text uses every core.

    How a table is stored doesn't tell how its text is dealt out: a file of one row group is read by one task
    whatever its size, and files of uneven size leave cores idle. Moving a text costs far less than parsing it.
    Default: the setting ``spark.forumpulse.spreadPartitions``, or else the shuffle partition count, but at least
    one task for each core; 0 leaves ``df`` as it is. Spark sorts before a round-robin repartition, so a retried
    task sends the same rows to the same place.
    """
    spark = df.sparkSession
    fallback = max(default_target_tasks(df), spark.sparkContext.defaultParallelism)
    wanted = int(spark.conf.get(SPREAD_SETTING, str(fallback))) if partitions is None else partitions
    return df.repartition(wanted) if wanted else df


def default_target_tasks(df: DataFrame) -> int:
    """The session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def find_hot_keys(df: DataFrame, key: str, target_tasks: int | None = None) -> DataFrame:
    """Keys holding more than ``1 / target_tasks`` of ``df``'s rows, with a salt count each.

    Returns ``(__hot_key, __salts)``; ``__salts`` is the number of slices the
    key's rows should be spread over, at most ``target_tasks``. At most
    ``target_tasks`` rows come back.
    """
    tasks = max(1, target_tasks or default_target_tasks(df))
    keys = df.select(F.col(key).alias(_HOT_KEY))
    fair_share = keys.count() / tasks
    counts = keys.where(F.col(_HOT_KEY).isNotNull()).groupBy(_HOT_KEY).count()
    hot = [
        (r[_HOT_KEY], min(tasks, max(2, math.ceil(r["count"] / fair_share))))
        for r in counts.where(F.col("count") > fair_share).collect()
    ]
    schema = T.StructType([
        T.StructField(_HOT_KEY, df.schema[key].dataType),
        T.StructField(_SALTS, T.IntegerType()),
    ])
    return df.sparkSession.createDataFrame(hot, schema)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: DataFrame | None,
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``left.left_key = right.right_key`` with hot keys of ``left`` salted.

    ``salt_by`` names left columns that tell rows apart (a row key), so the
    rows of one hot key spread evenly and deterministically over its salts.
    Every row of ``right`` whose key is hot is copied once per salt; the
    result equals the plain join. ``how`` is ``inner`` or ``left``.
    """
    cond_plain = left[left_key] == right[right_key]
    if hot is None or hot.isEmpty():
        return left.join(right, cond_plain, how)
    hot_b = F.broadcast(hot)
    salted_left = (
        left.join(hot_b, left[left_key] == hot_b[_HOT_KEY], "left")
        .withColumn(
            _SALT,
            F.when(
                F.col(_SALTS).isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col(_SALTS)),
            ).otherwise(F.lit(0)).cast("int"),
        )
        .drop(_HOT_KEY, _SALTS)
    )
    r_salt = "__r_salt"
    copies: Column = F.when(
        F.col(_SALTS).isNotNull(), F.sequence(F.lit(0), F.col(_SALTS) - 1)
    ).otherwise(F.array(F.lit(0)))
    salted_right = (
        right.join(hot_b, right[right_key] == hot_b[_HOT_KEY], "left")
        .withColumn(r_salt, F.explode(copies))
        .drop(_HOT_KEY, _SALTS)
    )
    cond = (salted_left[left_key] == salted_right[right_key]) & (
        salted_left[_SALT] == salted_right[r_salt]
    )
    return salted_left.join(salted_right, cond, how).drop(_SALT, r_salt)
