"""Projected risk scores: better than an unchanged score, and blind to what came later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.operators import projection
from sitepulse.plans import jobs
from sitepulse.sources import storage
from tests.conftest import feeds_dir


@pytest.fixture(scope="module")
def history(spark):
    return storage.materialize(jobs.project_risk_history(spark, feeds_dir("sf0.1")), "tests")


@pytest.fixture(scope="module")
def projects(spark):
    return spark.read.parquet(f"{feeds_dir('sf0.1')}/projects.parquet")


@pytest.fixture(scope="module")
def projected(history, projects):
    return storage.materialize(projection.project_risk_projection(history, projects), "tests")


def test_error_on_projects_kept_out(history, projected):
    later = history.select("project_id", F.col("week_start").alias("target_week"), F.col("risk_score").alias("outcome"))
    now = history.select("project_id", "week_start", "risk_score")
    cases = projected.where("project_id % 10 = 0").join(later, ["project_id", "target_week"]).join(now, ["project_id", "week_start"])
    errors = cases.groupBy("horizon_days").agg(
        F.countDistinct("project_id").alias("projects"), F.sqrt(F.avg((F.col("projected_score") - F.col("outcome")) ** 2)).alias("own"),
        F.sqrt(F.avg((F.col("risk_score") - F.col("outcome")) ** 2)).alias("unchanged")).collect()
    assert len(errors) == 3
    for r in errors:
        assert r.projects >= 10 and r.own <= 0.95 * r.unchanged, r


def test_later_rows_change_nothing(history, projects, projected):
    """What was projected by the middle of 2023 comes out the same without anything dated later."""
    until = dt.date(2023, 6, 26)
    blind = projection.project_risk_projection(history.where(F.col("week_start") <= until), projects)
    both = blind.join(projected.select("project_id", "week_start", "horizon_days", F.col("projected_score").alias("full")),
                      ["project_id", "week_start", "horizon_days"])
    assert both.count() == projected.where(F.col("week_start") <= until).count() > 1000
    assert both.where(F.abs(F.col("projected_score") - F.col("full")) > 0.01).count() == 0  # sums may differ in their last digit


def test_rows_and_dates(history, projects, projected):
    delay = F.coalesce("actual_delay_days", F.lit(0))
    running = history.join(projects.select("project_id", "planned_end_date"), "project_id") \
        .where(F.date_add("week_start", 6) < F.date_add("planned_end_date", delay))
    assert projected.count() == 3 * running.count()
    rows = projected.groupBy("horizon_days", F.datediff("target_week", "week_start").alias("days")).count().collect()
    assert {(r.horizon_days, r.days) for r in rows} == {(30, 35), (60, 63), (90, 91)}
    assert projected.where("projected_score NOT BETWEEN 7 AND 100").count() == 0
    assert projection.project_risk_projection(history.limit(0), projects).count() == 0
