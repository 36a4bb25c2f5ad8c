"""Ordering helpers that avoid funnelling a whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.sources import storage


def _pinned(df: DataFrame) -> DataFrame:
    """Write a range-partitioned frame once so both uses below see the same partition ids."""
    return storage.materialize(df, "ranges")


def sequential_ids(df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row count of all earlier ranges. Only one row per range
    (bounded by the number of partitions) ever meets in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = _pinned(df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
            .drop("_range", "_local", "_offset"))


def rank_within_groups(df: DataFrame, group: str, order: list[Column | str], name: str,
                       partitions: int | None = None) -> DataFrame:
    """Number rows 1..n inside each ``group`` in ``order``, even when one group is huge.

    Rows are range-partitioned on (group, order), so a large group spans many
    partitions. Each (range, group) slice is numbered locally and shifted by the
    sizes of the same group's slices in earlier ranges. The slice-size table has
    at most (partitions + groups) rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = _pinned(df.repartitionByRange(n, F.col(group), *order_cols).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_range", group).orderBy(*order_cols)))
    sizes = local.groupBy("_range", group).agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_range", group,
        F.coalesce(F.sum("_size").over(Window.partitionBy(group).orderBy("_range")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_range", group])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))
