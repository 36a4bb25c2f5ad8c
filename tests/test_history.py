"""Results that must not lose projects, tasks or days: risk history, category periods, samples and forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sitepulse.operators import approx, history, learn, timeseries
from sitepulse.plans import jobs
from sitepulse.sources.feeds import load_feeds, read_feed
from sitepulse.sources.schemas import FEEDS, LOGS
from tests.conftest import feeds_dir


def test_history_keeps_projects_without_reports(spark):
    feeds = load_feeds(spark, feeds_dir("sf0.001"))
    silent = feeds.projects.select("project_id").first().project_id
    updates = feeds.task_progress_updates.where(F.col("project_id") != silent)
    rows = history.project_risk_history(feeds.projects, feeds.tasks, updates, feeds.issues_ncr_rfi, feeds.weather_log,
                                        *(read_feed(spark, log, feeds_dir("sf0.001")) for log in LOGS))
    assert rows.select("project_id").distinct().count() == feeds.projects.count()
    assert rows.where(F.col("project_id") == silent).count() == 1


def test_category_periods_cover_every_week_once(spark):
    weekly = jobs.project_risk_history(spark, feeds_dir("sf0.001")).orderBy("project_id", "week_start").collect()
    expected: list[list] = []
    for row in weekly:
        if expected and expected[-1][:2] == [row.project_id, row.risk_category]:
            expected[-1][3] = row.week_start + dt.timedelta(6)
        else:
            expected.append([row.project_id, row.risk_category, row.week_start, row.week_start + dt.timedelta(6)])
    got = jobs.risk_category_changes(spark, feeds_dir("sf0.001")).orderBy("project_id", "valid_from").collect()
    assert [[r.project_id, r.risk_category, r.valid_from, r.valid_to] for r in got] == expected
    assert sum(r.is_current for r in got) == len({r.project_id for r in got})


def test_backtest_counts_later_slips(spark):
    root = feeds_dir("sf0.01")
    planned = {r.project_id: r.planned_end_date for r in load_feeds(spark, root).projects.collect()}
    weekly = {(r.project_id, r.week_start): r for r in jobs.project_risk_history(spark, root).collect()}
    slips: dict[str, list[int]] = {}
    for (project, week), row in weekly.items():
        later, delay = weekly.get((project, week + dt.timedelta(91))), row.actual_delay_days or 0
        if later and week + dt.timedelta(6) < planned[project] + dt.timedelta(delay):
            slips.setdefault(row.risk_category, []).append((later.actual_delay_days or 0) - delay)
    rows = jobs.risk_score_backtest(spark, root).collect()
    assert {r.risk_category: r.cases for r in rows} == {c: len(s) for c, s in slips.items()} and rows
    for r in rows:
        own = slips[r.risk_category]
        assert abs(float(r.slipped_pct) - 100 * sum(x > 0 for x in own) / len(own)) <= 0.00501
        assert abs(float(r.avg_further_delay) - sum(own) / len(own)) <= 0.00501


def _updates(spark, rows: list[dict]):
    """Made-up progress reports."""
    schema = FEEDS["task_progress_updates"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_sample_has_every_project(spark):
    day = dt.date(2024, 1, 1)
    rows = _updates(spark, [{"update_id": i, "task_id": 1, "project_id": i % 400, "update_date": day} for i in range(1200)])
    drawn = approx.sampled_report_audit(rows).groupBy("project_id").count().collect()
    assert len(drawn) == 400 and {r["count"] for r in drawn} == {1}


def test_tasks_missing_from_the_task_feed_are_scored(spark):
    feeds = load_feeds(spark, feeds_dir("sf0.01"))
    gone = feeds.task_progress_updates.groupBy("task_id").count().where("count > 5").first().task_id
    features = learn.task_overrun_features(feeds.tasks.where(F.col("task_id") != gone), feeds.task_progress_updates)
    assert features.where(F.col("task_id") == gone).count() == 1


def test_forecast_days_are_exact(spark):
    # Three percent in seven days leave 97 percent for 226 and a third days: 227 whole ones.
    rows = _updates(spark, [
        {"update_id": i, "task_id": 5, "project_id": 1, "update_date": dt.date(2024, 1, 1) + dt.timedelta(7 * i),
         "actual_pct_complete": Decimal(3 * i)} for i in range(2)])
    forecast = timeseries.completion_forecast(rows).first()
    assert forecast.forecast_finish == dt.date(2024, 1, 8) + dt.timedelta(227)
