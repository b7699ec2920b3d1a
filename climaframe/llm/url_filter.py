"""URL rules by hashed host and path expressions.

A rule names a host, which covers its subdomains, and the start of a path.  Each
URL is expanded into the hosts above it and the starts of its path that any rule
could name.  Those expressions meet the rules in an equality join on a short
prefix of their digests; full digests confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, column: str = "url", default: str = "allow") -> DataFrame:
    """Every row with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host (in any case), path and verdict (allow or block).  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The rule with the longest host and path together wins, then the one with the
    longer host, then a block.  URLs that no rule fits have a null rule and the
    ``default`` verdict, as have null URLs and those without ``://``.
    """
    added = {"host", "path", "rule", "verdict"}
    own = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in added]
    judged = pages.select(*own, host_of(F.col(column)).alias("host"), path_of(F.col(column)).alias("path"))
    known = rules.where(F.col("host").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    )
    # The shapes of rules bound the expansion: how many labels a host has, and
    # how long paths are.  One row, whatever the number of rules.
    shapes = known.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths"),
    ).first()
    urls = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shapes["labels"] or 1))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    lengths = F.array(*[F.lit(n) for n in shapes["lengths"] or [0]])
    starts = F.transform(
        F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expressions = (
        urls.withColumn("above", F.explode(above))
        .withColumn("start", F.explode(starts))
        .select("host", "path", F.sha2(F.concat("above", "start"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    digests = known.withColumn("rule_digest", F.sha2(F.concat("rule_host", "rule_path"), 256)).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)
    )
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    winners = (
        expressions.join(digests, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("winner"))
    )
    return judged.join(winners, ["host", "path"], "left").select(
        *own,
        "host",
        "path",
        F.col("winner.rule").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
