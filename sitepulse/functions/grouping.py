"""Grouping by cleaned text while showing a representative spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import labels as L


def text_key(c: str) -> F.Column:
    """Grouping key of a free-text label: trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(L.trimmed(c))


def modal_spelling(df: DataFrame, keys: list[str], text: str, out: str) -> DataFrame:
    """Most frequent trimmed spelling of ``text`` per ``keys``; ties to the smallest.

    Two partial aggregations: count per (keys, spelling), then the minimum of
    (−count, spelling) per key. Struct ordering compares strings by code point.
    """
    counts = (df.select(*keys, L.trimmed(text).alias("_spelling"))
              .groupBy(*keys, "_spelling").agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col("_spelling").alias("s")))
                                     .alias("_best"))
    return best.select(*keys, F.col("_best.s").alias(out))
