"""Writing jobs: validation with quarantine, CSV round trip, reruns and rescoring."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.operators import model
from sitepulse.plans import jobs, portfolio
from sitepulse.sources import feeds as feeds_mod
from sitepulse.sources import schemas
from tests.conftest import feeds_dir

WS = " \t\n\r\f\v"


def _valid_date(s: str) -> bool:
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pat, s):
            try:
                datetime.strptime(s, fmt)
                return True
            except ValueError:
                return False
    return False


def test_schema_mismatch_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "bad_feeds")
    src = feeds_dir("sf0.001")
    for name in schemas.FEEDS:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "weather_log":
            df = df.withColumn("rainfall_mm", F.col("rainfall_mm").cast("double"))
        df.write.mode("overwrite").parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(feeds_mod.SchemaMismatch):
        jobs.feed_validation_quarantine(spark, bad, os.path.join(scratch_dir, "bad_out"))


def test_rescoring_reads_the_stored_table_and_writes_new_versions(spark, scratch_dir):
    stored, out = os.path.join(scratch_dir, "stored"), os.path.join(scratch_dir, "rescored")
    metrics = jobs.project_risk_refresh(spark, feeds_dir("sf0.01"), stored)
    assert metrics.columns == portfolio.FACT_COLUMNS and len(metrics.columns) == 37
    before = sorted(metrics.select("project_id", "risk_score", "risk_category").collect())
    # Made-up wrong scores, which rescoring must replace.
    spoilt = os.path.join(scratch_dir, "spoilt")
    metrics.withColumn("risk_score", F.lit(0).cast("decimal(10,2)")).write.parquet(spoilt)
    for _ in range(2):
        assert sorted(jobs.rescore_project_metrics(spark, spoilt, out).collect()) == before
    assert len(os.listdir(out)) == 2
    assert spark.read.parquet(spoilt).where("risk_score <> 0").count() == 0


def test_views_read_the_written_star(spark, scratch_dir):
    root, out = feeds_dir("sf0.001"), os.path.join(scratch_dir, "views")
    rows = {r.view_name: r.row_count for r in jobs.report_views_publish(spark, root, out).collect()}
    assert rows["vw_critical_path_risk"] == jobs.critical_path_risk(spark, root).count()
    view, direct = spark.table("vw_critical_path_risk"), jobs.critical_path_risk(spark, root)
    assert view.exceptAll(direct).count() == 0 and direct.exceptAll(view).count() == 0
    assert rows["vw_project_risk_summary"] == spark.read.parquet(os.path.join(root, "projects.parquet")).count()


def test_cleaning_twice_changes_nothing(spark):
    root = feeds_dir("odd")
    once = jobs.clean_progress_updates(spark, root)
    as_feed = once.withColumn("actual_finish_date", F.date_format("actual_finish_date", "yyyy-MM-dd"))
    twice = model.clean_progress_updates(as_feed)
    assert once.exceptAll(twice).count() == 0


def test_labels_match_ignoring_case_and_space(spark):
    # Made-up label values covering padding, case, blanks and unknowns.
    df = spark.createDataFrame([(" blocked ",), ("IN PROGRESS",), ("",), (None,), ("Paused",), ("\tCompleted",)], "s string")
    got = [r.c for r in df.select(L.canonical("s", L.TASK_STATUSES).alias("c")).collect()]
    assert got == ["Blocked", "In Progress", None, None, "Paused", "Completed"]
    reasons = spark.createDataFrame([(" none",), ("NONE",), ("material delay ",), ("Site Access",)], "s string")
    assert [r.c for r in reasons.select(L.reason_code("s").alias("c")).collect()] == \
        [None, None, "Material Delay", "Site Access"]


def test_finish_date_formats(spark):
    df = spark.createDataFrame([("2024-03-05",), ("05/03/2024",), ("",), (None,), ("31/02/2024",), ("2024/03/05",),
                                ("20240305",)], "s string")
    got = [r.d for r in df.select(model.parse_finish_date("s").alias("d")).collect()]
    assert [None if d is None else d.isoformat() for d in got] == ["2024-03-05", "2024-03-05", None, None, None, None, None]


@pytest.mark.parametrize("name", ["csv_export", "fact_task_progress", "preview_progress", "progress_regressions", "stalled_tasks"])
def test_tasks_do_not_hold_all_reports_they_read(spark, name):
    """Repeats are looked for after the reports are dealt out, not before."""
    root = feeds_dir("odd")
    df = jobs.build_star_tables(feeds_mod.load_feeds(spark, root))["fact_task_progress"] if name == "csv_export" else getattr(jobs, name)(spark, root)
    before_the_first_shuffle = df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "FileScan" in before_the_first_shuffle and "Aggregate" not in before_the_first_shuffle


@pytest.mark.parametrize("name", ["fact_task_progress", "preview_progress", "progress_regressions", "stalled_tasks"])
def test_more_reports_are_dealt_to_more_tasks(spark, monkeypatch, name):
    """What one task holds does not grow with the feed."""
    root = feeds_dir("odd")
    monkeypatch.setattr(model, "FEW_REPORTS", 100)
    shares = feeds_mod.read_feed(spark, "task_progress_updates", root).count() // 100
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert f", {min(200, shares)}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("name", ["progress_regressions", "stalled_tasks"])
def test_reports_of_a_task_are_shuffled_once(spark, monkeypatch, name):
    monkeypatch.setattr(model, "FEW_REPORTS", 100)
    plan = getattr(jobs, name)(spark, feeds_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(task_id") == plan.count("Exchange ") == 1
