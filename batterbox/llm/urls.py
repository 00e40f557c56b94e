"""Block and allow rules for URLs, matched by equality instead of pattern search.

A rule is a host and a path that ends with a slash; it covers the host, its subdomains and every path below. A URL is
expanded into the expressions of rules that could cover it. These meet the rules on a short hash prefix; the full digest
confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.sources.tables import read_table

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first "://" up to a slash, question mark or hash, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for the distinct ``urls`` (host, path) that a rule (host, path, verdict) covers.

    Of equally long rules, one that blocks wins. No URL is expanded beyond the most labels and slashes in a rule.
    """
    text = F.concat("host", "path")
    rules = rules.filter("host is not null and path is not null").select(
        text.alias("rule"), "verdict", F.sha2(text, 256).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), F.size(F.split("path", "/")).alias("slashes"))
    deepest = rules.agg(F.max("labels"), F.max("slashes") - 1).first()
    labels, slashes = deepest[0] or 0, deepest[1] or 0
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max(1, labels)))),
                        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    within = F.least(F.size(F.split("path", "/")) - 1, F.lit(slashes))
    paths = F.when(within > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(within, F.lit(1))),
        lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    digests = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS).alias("prefix")
    expanded = urls.distinct().select("host", "path", F.explode(digests).alias("digest"))
    met = expanded.select("*", short("digest")).join(rules.select("*", short("rule_digest")), "prefix")
    best = F.max(F.struct(F.length("rule").alias("long"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    return met.filter("digest = rule_digest").groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row; without a rule the verdict is ``otherwise``.

    Null URLs and those without "://" have an empty host and path, which no rule covers. Repeated rows stay.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = matched_rules(parts.select("host", "path"), rules)
    return parts.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.sql("select * from values " + ", ".join(map(repr, RULES)) + " as rules(host, path, verdict)")
    return judge_urls(read_table(spark, folder, "pages"), rules)
