"""Reading the six raw feeds with their declared schemas.

Feeds are read by column name and coerced to the declared types, so a feed with
extra columns or a different column order still loads. Parquet is the default
format; CSV feeds (as first exported from the project systems) are read as
text and conformed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.sources import schemas


class SchemaMismatch(ValueError):
    """A feed's columns or types differ from its declared schema."""


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a feed under ``root``: ``<root>/<name>.parquet`` or a CSV folder."""
    return os.path.join(root, f"{name}.parquet") if fmt == "parquet" else os.path.join(root, name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in order, cast to their types.

    Decimal casts round half-up to the declared scale. A missing column is an
    error rather than silently NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_feed(spark: SparkSession, name: str, root: str, fmt: str = "parquet", strict: bool = False,
              line_breaks: bool = True) -> DataFrame:
    """Load one feed as a typed DataFrame.

    ``strict`` refuses a Parquet feed whose stored types differ from the
    declared ones instead of casting them. CSV files are UTF-8 with a header and the
    text NULL for missing values. If no text has ``line_breaks``, large ones are read
    in parts; otherwise each file is one task.
    """
    schema = (schemas.FEEDS | schemas.LOGS)[name]
    path = feed_path(root, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
        if strict:
            check_schema(raw, schema, name)
        return conform(raw, schema)
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, inferSchema=False, nullValue="NULL",
                             emptyValue="", encoding="UTF-8", multiLine=line_breaks, escape='"')
        return conform(raw, schema)
    raise ValueError(f"unsupported feed format: {fmt}")


@dataclass(frozen=True)
class Feeds:
    """The six raw feeds of one portfolio snapshot."""

    projects: DataFrame
    tasks: DataFrame
    task_progress_updates: DataFrame
    issues_ncr_rfi: DataFrame
    weather_log: DataFrame
    task_dependencies: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.FEEDS}


def load_feeds(spark: SparkSession, root: str, fmt: str = "parquet", strict: bool = False) -> Feeds:
    """Read all six feeds under ``root``."""
    return Feeds(**{name: read_feed(spark, name, root, fmt, strict) for name in schemas.FEEDS})
