"""Score ladders on hand-computed vectors, at, below and above the cuts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import scoring

SCHEMA = "project_id bigint, actual_delay_days int, blocked_tasks_count bigint, total_tasks bigint, " \
         "work_stop_days bigint, open_issues bigint"

# (delay, blocked, tasks, stops, open) -> (score, category), worked out by hand from the ladders.
VECTORS = [
    ((12, 31, 216, 75, 29), ("43.00", "Medium Risk")),
    ((25, 12, 203, 65, 27), ("23.50", "Low Risk")),
    ((100, 21, 178, 56, 31), ("57.00", "Medium Risk")),   # 11.798% stays below the 11.8 cut
    ((95, 40, 221, 84, 33), ("90.00", "High Risk")),
    ((16, 23, 160, 73, 21), ("33.50", "Low Risk")),
    ((0, 0, 0, 0, 0), ("7.00", "Low Risk")),               # no tasks: blocked % is NULL
    ((None, 0, 10, 0, 0), ("7.00", "Low Risk")),           # NULL delay takes the last step
    ((96, 144, 1000, 80, 33), ("100.00", "High Risk")),    # every factor exactly at its top cut
    ((95, 143, 1000, 79, 32), ("72.00", "High Risk")),     # every factor just below its top cut: 30 + 21 + 14 + 7
    ((40, 118, 1000, 62, 27), ("44.00", "Medium Risk")),
]


@pytest.mark.parametrize("inputs,expected", VECTORS)
def test_shipped_model(spark, inputs, expected):
    df = spark.createDataFrame([(1, *inputs)], SCHEMA)
    row = scoring.rescore(df, scoring.SHIPPED_MODEL).collect()[0]
    assert (row.risk_score, row.risk_category) == (Decimal(expected[0]), expected[1])


def test_scorecard_sums_to_score(spark):
    df = spark.createDataFrame([(i, *v[0]) for i, v in enumerate(VECTORS)], SCHEMA)
    card = scoring.scorecard(df).groupBy("project_id").agg(F.sum("contribution").alias("s"))
    scored = scoring.rescore(df).select("project_id", "risk_score")
    bad = card.join(scored, "project_id").where(F.col("s") != F.col("risk_score"))
    assert bad.count() == 0


def test_first_model_range(spark):
    schema = "project_id bigint, actual_delay_days int, blocked_tasks_count bigint, total_tasks bigint, " \
             "open_issues bigint, material_labour_delays bigint, work_stop_days bigint, velocity_raw double"
    rows = [(1, 0, 0, 0, None, None, None, None), (2, 200, 90, 100, 50, 500, 500, 0.1)]
    out = {r.project_id: (r.risk_score, r.risk_category)
           for r in scoring.rescore(spark.createDataFrame(rows, schema), scoring.FIRST_MODEL).collect()}
    assert out == {1: (Decimal("3.15"), "Low Risk"), 2: (Decimal("18.50"), "Low Risk")}


def test_first_model_bands_on_injected_scores(spark):
    df = spark.createDataFrame([(60.0,), (60.01,), (30.0,), (30.01,)], "risk_score double")
    got = [r.c for r in df.select(scoring.category_column(scoring.FIRST_MODEL, F.col("risk_score")).alias("c")).collect()]
    assert got == ["Medium Risk", "High Risk", "Low Risk", "Medium Risk"]
