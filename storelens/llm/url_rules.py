"""Verdicts on URLs from rules for hosts and paths.

Every URL expands into the expressions that a rule could be written for: its host and the domains
above it, each followed by a prefix of its path. URLs and rules meet on the first digits of the
SHA-256 of such an expression, so that the join compares short keys; the whole digest then decides,
and of the rules that fit the longest one wins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import tables
from storelens.llm.tables import sent_if_small, stored

#: Hexadecimal digits of a digest on which URLs and rules are joined.
PREFIX_DIGITS = 8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_parts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of every ``url``. The host reaches from the first ``://``
    to the path, the path to a query or fragment. Both are empty where ``://`` is missing."""
    bare = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^?#]*)", 1), F.lit(""))
    parted = pages.select("page_id", bare.alias("bare")).select(
        "page_id", "bare", F.substring_index("bare", "/", 1).alias("host")
    )
    path = F.substring("bare", F.length("host") + 1, F.length("bare"))
    return parted.select("page_id", lower_ascii(F.col("host")).alias("host"), path.alias("path"))


def expressions(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """The last one to ``labels`` labels of the host, each with every path prefix of one of the
    ``lengths``."""
    known = F.least(F.lit(labels), F.size(F.split(host, r"\.")))
    domains = F.transform(
        F.sequence(F.lit(1), known), lambda k: F.call_function("substring_index", host, F.lit("."), -k)
    )
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    prefixes = F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``
    (``page_id``, ``url``); other columns are ignored.

    A rule (``host``, ``path``, ``verdict``: ``allow`` or ``block``) fits its host and all hosts
    below it if the URL's path starts with the rule's. The rule with most characters wins, then the
    one with the longer host, then ``block``. Without a fitting rule ``rule`` is null and the
    verdict is ``default``. A null path in a rule counts as empty; a rule without a host, or whose
    path doesn't begin with a slash, fits nothing.

    Rules are sent to all executors up to a counted bound. Beyond it only those stay that share a
    digest prefix with some URL, each prefix taken once, so a popular domain makes no large group.
    """
    path = F.coalesce("path", F.lit(""))
    blocks = F.when(F.col("verdict") == "block", 1).otherwise(0)
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), path.alias("path"), blocks.alias("blocks"))
    rules = rules.filter("host != '' AND (path = '' OR path LIKE '/%')")
    # One number holds what decides between rules, and suffices to cut the rule out of the URL.
    order = F.shiftleft(F.length("host").cast("long") + F.length("path"), 32) + F.length("host") * 2 + F.col("blocks")
    digest = F.sha2(F.concat("host", "path"), 256)
    keyed = rules.groupBy(digest.alias("rule_digest")).agg(F.max(order).alias("order"))
    keyed = keyed.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    # As many lengths at most as the longest path of a rule has characters.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parts = with_parts(pages).withColumn("row", F.monotonically_increasing_id())
    asked = parts.select("*", F.explode_outer(expressions(F.col("host"), F.col("path"), labels, lengths)).alias("asked"))
    asked = asked.withColumn("digest", F.sha2("asked", 256))
    asked = asked.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    known = keyed.count()
    if known > tables.MAX_BROADCAST_ROWS:
        keyed = stored(keyed.join(asked.select("prefix").distinct(), "prefix", "left_semi"), "url-rules")
        known = keyed.count()
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.col("order")))
    judged = (
        asked.join(sent_if_small(keyed, known), "prefix", "left")
        .groupBy("row", "page_id", "host", "path")
        .agg(best.alias("best"))
    )
    host_length = F.shiftright(F.col("best").bitwiseAND(0xFFFFFFFF), 1).cast("int")
    path_length = F.shiftright("best", 32).cast("int") - host_length
    rule = F.concat(F.right("host", host_length), F.left("path", path_length))
    verdict = F.when(F.col("best") % 2 == 1, "block").when(F.col("best") % 2 == 0, "allow").otherwise(default)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
