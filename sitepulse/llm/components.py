"""Connected components of a link table, with every round written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.sources.storage import Scratch


def _with_least(near: DataFrame) -> DataFrame:
    """Rows (u, v) with the least node among ``u`` and all its ``v``. Hubs pre-aggregate on the map side."""
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return near.join(least, "u")


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang larger neighbours on each node's least one, then smaller ones likewise."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (_with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
             .where("u != v").distinct())
    # every row of ``large`` now points from a node to a smaller one
    small = _with_least(large)
    return (small.select(F.col("v").alias("u"), F.col("least").alias("v"))
            .union(small.select("u", F.col("least").alias("v"))).where("u != v").distinct())


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (u, v): the least node it is connected to.

    Alternating star rounds: their number grows with the logarithm of the
    longest chain, and no round holds more rows than twice the links. A link of
    a node with itself counts for nothing.
    """
    now = scratch.save(f"{name}-0", links.select("u", "v").where("u != v"))
    seen, k = None, 0
    while True:
        # the row count and two hashes tell whether a round changed any row
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen or state[0] == 0:
            break
        seen, k = state, k + 1
        now = scratch.save(f"{name}-{k}", _stars(now))
        scratch.drop(f"{name}-{k - 1}")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
