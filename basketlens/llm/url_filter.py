"""Allow and block URLs by host and path rules.

Every URL is expanded into the expressions a rule could be written as: each
suffix of its host at a dot, combined with each directory prefix of its path.
Expressions and rules meet in an equi-join on a short prefix of their SHA-256
digests; the full digests then confirm the match, and the longest rule wins.
Everything is DataFrame work, so rule lists may be as large as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that the join uses.
KEY_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column) -> Column:
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.split(path, "/", -1)
    prefixes = F.when(F.size(folders) > 1, F.transform(F.sequence(F.lit(1), F.size(folders) - 1), lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p)))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by ``rules`` (host, path, verdict).

    A rule covers its host and all subdomains where the URL's path starts with
    the rule's path, which begins and ends with ``/``; other rules raise an
    error. The longest matching rule wins, and of equal rules with different
    verdicts the one that blocks. Returns the rows of ``pages`` with ``host``,
    ``path``, ``rule`` and ``verdict``, which replace columns of those names.
    URLs that are null, have no ``://`` or match no rule get ``default`` and a
    null rule. Repeated rows stay.
    """
    sound = F.coalesce(F.col("path").rlike(r"(?s)^/(.*/)?$") & F.col("host").isNotNull(), F.lit(False))
    rules = rules.select(F.concat(F.lower("host"), F.when(sound, F.col("path")).otherwise(F.raise_error(F.lit("a rule needs a host and a path that begins and ends with /")))).alias("rule"), "verdict")
    rules = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2("rule", 256)
    rules = rules.select("rule", "verdict", digest.alias("digest"), F.substring(digest, 1, KEY_DIGITS).alias("key"))

    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    asked = pages.select("host", "path").where("host <> '' and path <> ''").distinct()
    asked = asked.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"))).alias("expression"))
    asked = asked.withColumn("full", F.sha2("expression", 256)).withColumn("key", F.substring("full", 1, KEY_DIGITS))
    found = asked.join(rules, "key").where("full = digest")
    best = found.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("best"))
    # The given columns travel in one, so their names can't clash with those used here.
    judged = pages.select("host", "path", F.struct("*").alias("page")).join(best, ["host", "path"], "left")
    return judged.select("page.*", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
