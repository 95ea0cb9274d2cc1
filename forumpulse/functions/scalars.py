"""Scalar column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 50 US states plus the capital district, exactly as author flairs are
# matched against them (case-sensitive, "District Of Columbia" with a capital O).
STATE_NAMES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "District Of Columbia", "Florida", "Georgia",
    "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota",
    "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey",
    "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon",
    "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah",
    "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_hash32(text: Column | str) -> Column:
    """First 32 bits of the MD5 digest of ``text`` as a non-negative BIGINT.

    Portable: any engine with MD5 gives the same number, so samples, splits
    and folds do not depend on partitioning, row order or engine.
    """
    return F.conv(F.substring(F.md5(_col(text)), 1, 8), 16, 10).cast("bigint")


def salted_hash32(salt: str, key: Column | str) -> Column:
    """``stable_hash32`` of ``salt + ':' + key``."""
    return stable_hash32(F.concat(F.lit(salt + ":"), _col(key)))


def strip_link_prefix(link_id: Column | str) -> Column:
    """Drop the three-character type prefix (``t3_``) whatever it is; null stays null."""
    return F.substring(_col(link_id), 4, 1 << 30)


def epoch_to_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def is_state(flair: Column | str, names=STATE_NAMES) -> Column:
    """1 when the flair equals one of ``names`` exactly, else 0 (null gives 0)."""
    return F.when(_col(flair).isin(list(names)), F.lit(1)).otherwise(F.lit(0))


def share(flag: Column | str) -> Column:
    """Share of rows whose 0/1 flag is 1: flag sum over row count, as a double."""
    return (F.sum(_col(flag)) / F.count(F.lit(1))).cast("double")
