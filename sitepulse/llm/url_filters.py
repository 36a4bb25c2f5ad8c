"""URL filters: pattern rules found through their rarest word, so that few patterns run per URL.

A rule can only match a URL that holds all of the rule's literal words. Each rule is
filed under the one that fewest URLs have. A URL's words fetch the rules filed under
them, and only those rules' regular expressions are run.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.sources.storage import Scratch

#: Words of advertising, gambling and spam hosts, blocked wherever a host name has them.
UNWANTED = ["ads", "adserver", "bets", "casino", "click", "pills", "poker", "porn", "spam", "track", "xxx"]
_RULE = pa.schema({"rule": pa.string(), "pattern": pa.string(), "words": pa.list_(pa.string()), "verdict": pa.string(),
                   "weight": pa.int32()})


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rules(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of rules whose size is known, so that joins can send it to the tasks."""
    columns = {f.name: pa.array(values, f.type) for f, values in zip(_RULE, zip(*rows) if rows else [[]] * len(_RULE), strict=True)}
    return spark.createDataFrame(pa.table(columns))


def site_rules(spark: SparkSession, sites: dict[str, str]) -> DataFrame:
    """Rules from ``host/path`` prefixes to verdicts. A prefix covers the host, its subdomains and paths that start so.

    The host must be closed by a slash: without it, ``net`` would also cover ``network.org``.
    """
    rows = []
    for rule, verdict in sites.items():
        if not re.match(r"[^/]*\w[^/]*/", rule):
            raise ValueError(f"no host closed by a slash in site rule {rule!r}")
        # the last word of a path may go on in the URL, so it is no whole word there
        whole = re.sub(r"[^/\W]+$", "", rule)
        rows.append((rule, rf"^(?:[^/]*\.)?{re.escape(rule)}", re.findall(r"\w+", whole), verdict, len(rule)))
    return _rules(spark, rows)


def unwanted_rules(spark: SparkSession, words: list[str] = UNWANTED) -> DataFrame:
    """Rules that block hosts with one of ``words`` between dots or hyphens. Any site rule outweighs them."""
    return _rules(spark, [(None, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", [word], "block", 0)
                          for word in words])


def filter_urls(pages: DataFrame, rules: DataFrame, carry: list[str], url: str = "url") -> DataFrame:
    """Judge every row's URL by ``rules`` (rule, pattern, words, verdict, weight).

    A pattern is matched against the host followed by the path; ``words`` are runs of
    letters, digits and underscores that every match holds whole. Of the rules that match,
    the one with the greatest weight decides, then the least by name and pattern. Returns
    the columns ``carry`` with ``host``, ``path``, ``rule`` and ``verdict``; where no rule
    matches, the verdict is allow. NULL URLs and those without ``://`` have neither host
    nor path. Equal URLs are judged once. Rules without words match nothing.
    """
    scratch = Scratch(pages.sparkSession, "url-filters")
    held = {f"carried_{i}": c for i, c in enumerate(carry)}
    rows = pages.select(*(F.col(c).alias(h) for h, c in held.items()), host(F.col(url)).alias("host"),
                        path(F.col(url)).alias("path"))
    places = rows.select("host", "path").distinct()
    words = scratch.save("words", places.select("host", "path", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat("host", "path"), F.lit(r"(?U)\w+"), F.lit(0)))).alias("word")))

    literals = rules.select("*", F.explode("words").alias("word"))
    common = (words.join(literals.select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("urls")))
    filed = scratch.save("rules", literals.join(common, "word", "left")
                         .groupBy("rule", "pattern", "verdict", "weight")
                         .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "word"))["word"].alias("word")))
    matched = (words.join(filed, "word").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
               .groupBy("host", "path")
               .agg(F.min(F.struct((-F.col("weight")).alias("weight"), "rule", "pattern", "verdict")).alias("first")))
    return (rows.join(matched, ["host", "path"], "left")
            .select(*(F.col(h).alias(c) for h, c in held.items()), "host", "path", F.col("first.rule").alias("rule"),
                    F.coalesce("first.verdict", F.lit("allow")).alias("verdict")))
