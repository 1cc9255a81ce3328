"""Allow and block rules for URLs, found by hash.

A rule names a host (with all its subdomains) and the beginning of a path. A
URL is expanded into the expressions that could be such a rule: suffixes of
its host with prefixes of its path, in the shapes (number of labels, length
of path) that occur among the rules. Expressions meet the rules on the first
bytes of their digests, which keeps the join narrow; the full digest then
confirms the match, and the longest matching rule decides. Distinct URLs are
judged once, so a URL that fills a third of the table costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that serve as join key.
SHORT = 8


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str | Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lower(host), F.lit(""))


def url_path(url: str | Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. The longest
    fitting rule (host and path together) decides; between equally long ones
    the longer host, then ``block``. Without one, rule is null and the verdict
    is ``default``: also for null and malformed URLs. Columns of ``pages``
    that have one of the four names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .withColumn("host", _lower(F.col("host"))).distinct()
             .withColumn("labels", F.size(F.split("host", r"\."))))
    shapes = rules.select("labels", F.length("path").alias("long")).distinct().collect()
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("_known"), F.concat("host", "path").alias("rule"),
        F.struct((F.length("host") + F.length("path")).alias("long"), F.length("host").alias("host"),
                 (F.col("verdict") == "block").alias("block"), "verdict").alias("rank"))

    urls = (pages.select("url").where("url is not null").distinct()
            .select("url", url_host("url").alias("_name"), url_path("url").alias("_path")))
    # At most one shape for each number of labels and length of a path, however many rules there are.
    listed = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.long).alias("long"))
                       for s in shapes]) if shapes else F.expr(
        "cast(array() as array<struct<labels:int,long:int>>)")
    labels, long = F.size(F.split("_name", r"\.")), F.length("_path")
    expanded = urls.withColumn("_shape", F.explode(F.filter(
        listed, lambda s: (s["labels"] <= labels) & (s["long"] <= long))))
    expanded = expanded.select("url", _digest(
        F.expr("substring_index(_name, '.', -_shape.labels)"),
        F.expr("left(_path, _shape.long)")).alias("_full"))
    judged = (expanded.withColumn("_short", F.left("_full", F.lit(SHORT)))
              .join(known.withColumn("_short", F.left("_known", F.lit(SHORT))), "_short")
              .where("_full = _known")
              .groupBy("url").agg(F.max(F.struct("rank", "rule")).alias("_best"))
              .select(F.col("url").alias("_url"), F.col("_best.rule").alias("rule"),
                      F.col("_best.rank.verdict").alias("verdict")))
    return (pages.join(judged, F.col("url") == F.col("_url"), "left").drop("_url")
            .withColumns({"host": url_host("url"), "path": url_path("url"),
                          "verdict": F.coalesce("verdict", F.lit(default))})
            .select(*pages.columns, "host", "path", "rule", "verdict"))
