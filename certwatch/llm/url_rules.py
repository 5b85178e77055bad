"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path. It fits URLs on that host and its
subdomains whose path starts with the rule's path; the longest fitting rule
decides. Each URL is expanded into its host's suffixes times the path lengths that
rules use. Expressions meet rules by an equi-join on four bytes of their SHA-256
digest, and the whole digest then confirms the match.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased; the path is what follows up to ``?``, ``#`` or the end. A
null URL, or one without ``://``, has an empty host and path and fits no rule.
Equal URLs are judged once and every row keeps its verdict; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"
HASH_PREFIX = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id`` and ``url``.

    ``rules`` has the columns of ``RULE_SCHEMA``. Of two rules for the same host and
    path the one with the greater verdict text ("block" over "allow") holds; rules
    with a null are ignored. Where no rule fits, ``rule`` is null and the verdict is ``default``.
    """
    rules = rules.dropna().groupBy(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("verdict").alias("rule_verdict"))
    rules = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    # One row that says which expressions can fit any rule at all.
    shape = rules.agg(F.struct(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("lengths")))

    pages = pages.select("page_id", "url")
    urls = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    suffixes = F.expr("array_distinct(transform(sequence(1, greatest(shape.labels, 1)), n -> substring_index(host, '.', -n)))")
    expanded = urls.where("host <> ''").withColumn("shape", shape.scalar()).select("url", "path", "shape.lengths", F.explode(suffixes).alias("suffix"))
    expressions = expanded.select("url", "suffix", "path", F.explode("lengths").alias("n")).where(F.length("path") >= F.col("n"))
    expressions = expressions.select("url", _digest(F.col("suffix"), F.expr("substring(path, 1, n)")).alias("digest"))
    found = expressions.join(rules, F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX)).where("digest = rule_digest")
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = found.groupBy("url").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), order).alias("best"))
    return pages.join(best, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), "url",
    )
