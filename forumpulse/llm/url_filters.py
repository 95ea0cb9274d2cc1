"""Block and allow lists for URLs, with DataFrame functions only.

A rule names a host and the beginning of a path. It fits URLs of that host and of
its subdomains whose path begins so; of several fitting rules the longest decides.

Comparing every URL with every rule would not scale. Instead each URL is expanded into
expressions: every suffix of its host with every folder above its page. A rule is
filed under one such expression, so URLs and rules meet in an equi-join on the first
hexadecimal digits of the expressions' SHA-256. The full digest and the rest of the rule's
path are compared afterwards. Expressions go no deeper than the rules do, which bounds
them also for URLs with thousands of dots or slashes.

Rules are broadcast only if their text is small; beyond that the join shuffles, with
hot hosts split.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.skew import ROW_KEY, find_hot_keys, salted_join, with_row_key

PREFIX_DIGITS = 8
MOST_BROADCAST_BYTES = 32 << 20
_RULE_BYTES = 200  # digest, numbers and the like of one rule


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; '' without ``://`` and for null."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _folder(path: Column, depth: Column) -> Column:
    """The path up to and with its slash number ``depth``; '' for 0."""
    return F.when(depth == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")))


def _filed_rules(rules: DataFrame) -> DataFrame:
    """Rules with the digest they are filed under and their precedence; incomplete rules are left out."""
    whole = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isin("allow", "block"))
    host, path = _lower(F.col("host")), F.col("path")
    folder = F.regexp_extract(path, r"(?s)^(.*/)?", 1)
    return whole.select(
        F.sha2(F.concat(host, folder), 256).alias("rule_digest"), path.alias("rule_path"),
        F.size(F.split(host, r"\.")).alias("labels"), _slashes(path).alias("depth"),
        F.struct(F.length(host) + F.length(path), F.length(host), (F.col("verdict") == "block").alias("block"),
                 F.concat(host, path).alias("rule"), F.col("verdict").alias("verdict")).alias("decision"),
    ).withColumn("rule_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))


def url_expressions(urls: DataFrame, labels: int, depth: int) -> DataFrame:
    """One row per row of ``urls`` (with host and path) and expression of at most so many host labels and slashes."""
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), F.size(F.split("host", r"\.")))),
                        lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.lit(depth), _slashes(F.col("path")))),
                          lambda d: _folder(F.col("path"), d))
    every = F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda f: F.sha2(F.concat(h, f), 256))))
    return urls.select("*", F.explode(every).alias("digest")).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). The longest fitting rule decides, host and
    path counted together; then the one with the longer host; then ``block``. A URL that no rule fits has a
    null rule and the verdict ``otherwise``. A null URL, or one without ``://``, has an empty host and path.
    Rules with a null, or with another verdict, fit nothing. Repeated pages keep their rows, repeated rules
    change nothing, other columns are ignored.
    """
    filed = _filed_rules(rules)
    size = filed.agg(F.max("labels"), F.max("depth"),
                     F.sum(F.octet_length("rule_path") + F.octet_length("decision.rule") + _RULE_BYTES)).first()
    keyed = with_row_key(pages.select("page_id", "url")).select(
        ROW_KEY, "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if size[0] is None:
        none = F.lit(None).cast("string")
        return keyed.select("page_id", "host", "path", none.alias("rule"), F.lit(otherwise).alias("verdict"))
    found = url_expressions(keyed, size[0], size[1])
    filed = filed.drop("labels", "depth")
    if size[2] <= MOST_BROADCAST_BYTES:
        met = found.join(F.broadcast(filed), found["prefix"] == filed["rule_prefix"], "left")
    else:
        met = salted_join(found, filed, "prefix", "rule_prefix", find_hot_keys(found, "prefix"), [ROW_KEY], "left")
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    best = met.groupBy(ROW_KEY, "page_id", "host", "path").agg(F.max(F.when(fits, F.col("decision"))).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
