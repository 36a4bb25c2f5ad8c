"""Running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitepulse.functions.shipping import shipped


def map_arrow(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow``, for functions of this package."""
    return shipped(df).mapInArrow(function, schema)
