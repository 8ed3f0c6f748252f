"""URL filter lists: which rule of a block/allow list decides each URL.

A rule names a host and a path start; it fits the host, all its subdomains and
every path that starts with the rule's.  The list may hold millions of rules,
so no rule is tested against every URL.  Each URL is expanded into the
expressions a rule for it could be filed under (host suffix plus folder of the
path), these meet the rules in an equi-join on a short hash prefix, and the
full digest, the rest of the path and the rules' precedence decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import ascii_lower, bind

# Hex digits of the digest that form the join key.
KEY_DIGITS = 8


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one or for null."""
    return ascii_lower(_part(url, 1))


def path_of(url: Column) -> Column:
    """Path between the host and the query or fragment; empty without one or for null."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))


def _host_suffixes(host: Column, most: int) -> Column:
    """``a.b.c`` -> ``a.b.c``, ``b.c``, ``c``; at most the ``most`` shortest."""
    return bind(
        F.split(host, r"\."),
        lambda labels: F.transform(
            F.sequence(F.greatest(F.size(labels) - most + 1, F.lit(1)), F.size(labels)),
            lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
        ),
    )


def _folders(path: Column, most: int) -> Column:
    """``/a/b`` -> empty, ``/``, ``/a/``; at most ``most`` slashes deep."""
    return bind(
        F.split(path, "/"),
        lambda parts: F.transform(
            F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most))),
            lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))),
        ),
    )


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(
    pages: DataFrame, rules: DataFrame, page: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """The deciding rule and verdict of every URL: ``page``, host, path, rule, verdict.

    ``rules`` has columns host, path and verdict.  The longest fitting rule
    (host and path together) wins; between equally long ones the longer host,
    then ``block``.  A URL without a fitting rule has a null rule and the
    ``default`` verdict, as have null URLs and those without ``://``, whose
    host and path are empty.  Rules without a host or a verdict fit nothing.
    Every input row gives one row, repeated rows included; other columns of
    ``pages`` are ignored.
    """
    listed = (
        rules.select(
            ascii_lower(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            F.col("verdict").alias("rule_verdict"),
        )
        .where((F.col("rule_host") != "") & F.col("rule_verdict").isNotNull())
        .withColumn("rule_digest", F.sha2(F.concat("rule_host", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)), 256))
        .withColumn("rule_key", F.substring("rule_digest", 1, KEY_DIGITS))
    )
    # No rule is filed under a longer host or a deeper folder than these, so
    # longer expressions of a URL need not be made.
    deepest = listed.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(_slashes(F.col("rule_path"))).alias("slashes")
    ).first()

    expressions = F.flatten(
        F.transform(
            _host_suffixes(F.col("host"), deepest.labels or 1),
            lambda suffix: F.transform(
                _folders(F.col("path"), deepest.slashes or 0), lambda folder: F.concat(suffix, folder)
            ),
        )
    )
    expanded = (
        pages.select(F.col(page).alias("page"), F.col(url).alias("url"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "page",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
        )
        .select("*", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("key", F.substring("digest", 1, KEY_DIGITS))
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))
    candidate = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    return (
        expanded.join(listed, F.col("key") == F.col("rule_key"), "left")
        .groupBy("row", "page", "host", "path")
        .agg(F.max(F.when(fits, candidate)).alias("best"))
        .select(
            F.col("page").alias(page),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
