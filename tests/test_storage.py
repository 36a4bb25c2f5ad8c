"""Stage output and concurrent table writes: exact round trips and the emptiness flag."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sitepulse.sources import storage


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_materialize_keeps_rows_and_schema(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id bigint, label string")
    out = storage.materialize(df, "test")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in df.schema]
    assert _rows(out, ["id", "label"]) == _rows(df, ["id", "label"])


def test_materialize_flagged_reports_true_rows(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True), (3, True)], "id bigint, ready boolean")
    out, found = storage.materialize_flagged(df, "ready", "test")
    assert found
    assert _rows(out, ["id", "ready"]) == _rows(df, ["id", "ready"])
    assert _rows(out.where(F.col("ready")), ["id"]) == [(1,), (3,), (3,)]


def test_materialize_flagged_all_false(spark):
    df = spark.createDataFrame([(1, False), (2, False)], "id bigint, ready boolean")
    out, found = storage.materialize_flagged(df, "ready", "test")
    assert not found
    assert _rows(out, ["id"]) == [(1,), (2,)]


def test_materialize_flagged_empty_frame(spark):
    df = spark.createDataFrame([], "id bigint, ready boolean")
    out, found = storage.materialize_flagged(df, "ready", "test")
    assert not found
    assert out.count() == 0
