"""Composed plans: feeds → per-project metrics → scored project table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import half_up_ratio
from sitepulse.operators import metrics, model, scoring
from sitepulse.sources.feeds import Feeds

FACT_COLUMNS = metrics.PROJECT_COLUMNS + metrics.METRIC_COLUMNS + ["risk_score", "risk_category"]

SCORED_COLUMNS = [
    "project_id", "project_name", "project_type", "client_type", "state", "city", "contractor_name",
    "consultant_name", "current_project_status", "actual_delay_days", "delay_percentage",
    "contract_duration_days", "project_value_cr",
    "total_tasks", "blocked_tasks_count", "work_stop_days", "open_issues",
]


def shipped_inputs(feeds: Feeds) -> DataFrame:
    """Projects with only the four inputs the shipped model reads, zero-filled.

    Builds just the aggregates needed (task totals, latest-report blocked
    counts, weather stops, open issues) so that reports do not pay for the
    other metrics.
    """
    dims = model.dim_projects(feeds.projects).select(*metrics.PROJECT_COLUMNS)
    totals = feeds.tasks.groupBy("project_id").agg(F.count(F.lit(1)).alias("total_tasks"))
    latest = model.latest_reports(feeds.task_progress_updates)
    blocked = latest.groupBy("project_id").agg(
        F.count_if(L.is_label("status_flag", "Blocked")).alias("blocked_tasks_count"))
    stops = feeds.weather_log.groupBy("project_id").agg(
        F.count_if(L.is_label("work_stop_flag", "Y")).alias("work_stop_days"))
    open_issues = feeds.issues_ncr_rfi.groupBy("project_id").agg(
        F.count_if(L.is_label("issue_status", "Open")).alias("open_issues"))
    joined = (dims.join(totals, "project_id", "left").join(blocked, "project_id", "left")
              .join(stops, "project_id", "left").join(open_issues, "project_id", "left"))
    return joined.select(*metrics.PROJECT_COLUMNS,
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ["total_tasks", "blocked_tasks_count", "work_stop_days", "open_issues"]])


def shipped_scores(feeds: Feeds) -> DataFrame:
    """Every project scored with the shipped four-factor model."""
    return scoring.rescore(shipped_inputs(feeds), scoring.SHIPPED_MODEL)


def risk_score_v2(feeds: Feeds) -> DataFrame:
    """Shipped score and category per project with the factor values it uses."""
    s = shipped_scores(feeds)
    return s.select("project_id", "actual_delay_days",
                    half_up_ratio(F.col("blocked_tasks_count") * 100, F.col("total_tasks"), 2).alias("blocked_pct"),
                    "work_stop_days", "open_issues", "risk_score", "risk_category")


def risk_score_v1(feeds: Feeds) -> DataFrame:
    """First six-factor score and category per project, over unfilled aggregates."""
    joined = scoring.first_model_inputs(metrics.joined_metrics(
        feeds.projects, feeds.tasks, feeds.task_progress_updates, feeds.issues_ncr_rfi, feeds.weather_log, None))
    return scoring.rescore(joined, scoring.FIRST_MODEL).select("project_id", "risk_score", "risk_category")


def project_metrics_fact(feeds: Feeds) -> DataFrame:
    """The 37-column project metrics fact scored with the shipped model."""
    joined = metrics.joined_metrics(feeds.projects, feeds.tasks, feeds.task_progress_updates,
                                    feeds.issues_ncr_rfi, feeds.weather_log, feeds.task_dependencies)
    stored = metrics.project_metrics(joined)
    return scoring.rescore(stored, scoring.SHIPPED_MODEL).select(*FACT_COLUMNS)


def risk_scorecard(feeds: Feeds) -> DataFrame:
    """Per project and shipped factor: value, points, weight, contribution."""
    return scoring.scorecard(shipped_inputs(feeds), scoring.SHIPPED_MODEL)
