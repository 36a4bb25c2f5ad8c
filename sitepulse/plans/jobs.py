"""Runnable jobs: each reads the feeds under a folder and returns its result.

Every function takes ``(spark, feeds_dir)``: ``feeds_dir`` holds the six feeds
as ``<name>.parquet``. Jobs that also write (the star schema, exports,
rescoring) write under the session's shared folder (see
``sitepulse.sources.storage``) unless given ``out_dir``, and return a
DataFrame describing or reading back what they wrote. Every run writes a folder of its
own there and then repoints the published views, so readers never see half a table.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import (approx, calibration, claims, closing, cube, graph, history, learn, metrics, model, projection,
                                 quality, reports, schedule, scoring, timeseries)
from sitepulse.plans import portfolio
from sitepulse.sources import sinks, storage
from sitepulse.sources.feeds import load_feeds, read_feed
from sitepulse.streaming import alerts, issues, streams


def _feeds(spark: SparkSession, feeds_dir: str):
    return load_feeds(spark, feeds_dir)


def _feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    return read_feed(spark, name, feeds_dir)


# --- Star schema -------------------------------------------------------------------------------

def dim_projects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.dim_projects(_feed(spark, feeds_dir, "projects"))


def dim_tasks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.dim_tasks(_feed(spark, feeds_dir, "tasks"))


def dim_delay_reasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.dim_delay_reasons(_feed(spark, feeds_dir, "task_progress_updates"))


def fact_task_progress(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.fact_task_progress(_feed(spark, feeds_dir, "task_progress_updates"))


def fact_issues(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.fact_issues(_feed(spark, feeds_dir, "issues_ncr_rfi"))


def fact_weather_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.fact_weather_impact(_feed(spark, feeds_dir, "weather_log"))


def latest_task_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.latest_task_status(_feed(spark, feeds_dir, "task_progress_updates"))


def critical_path_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return model.critical_path_risk(f.tasks, f.task_progress_updates)


def clean_progress_updates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return model.clean_progress_updates(_feed(spark, feeds_dir, "task_progress_updates"))


def dim_date(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the calendar dimension and read it back."""
    out = out_dir or os.path.join(storage.run_dir(spark, "calendar"), "dim_date")
    sinks.write_table(model.dim_date(_feed(spark, feeds_dir, "projects")), out)
    return spark.read.parquet(out)


# --- Per-project metrics -----------------------------------------------------------------------

def project_task_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return metrics.project_task_metrics(f.projects, f.tasks, f.task_progress_updates)


def project_delay_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return metrics.project_delay_counts(f.projects, f.task_progress_updates)


def project_issue_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return metrics.project_issue_metrics(f.projects, f.issues_ncr_rfi)


def project_weather_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return metrics.project_weather_metrics(f.projects, f.weather_log)


def project_dependency_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return metrics.project_dependency_counts(f.projects, f.task_dependencies)


def fact_project_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The 37-column project metrics fact scored with the shipped model."""
    return portfolio.project_metrics_fact(_feeds(spark, feeds_dir))


# --- Scoring -----------------------------------------------------------------------------------

def risk_score_v2(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return portfolio.risk_score_v2(_feeds(spark, feeds_dir))


def risk_score_v1(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return portfolio.risk_score_v1(_feeds(spark, feeds_dir))


def risk_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return portfolio.risk_scorecard(_feeds(spark, feeds_dir))


def _scored(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return portfolio.shipped_scores(_feeds(spark, feeds_dir))


def _calibration_long(spark: SparkSession, feeds_dir: str, with_progress: bool) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    inputs = portfolio.shipped_inputs(f)
    cols = {
        "delay_days": F.col("actual_delay_days"),
        "blocked_pct": scoring.factor_value(scoring.SHIPPED_MODEL.factors[1]),
        "work_stop_days": F.col("work_stop_days"),
        "open_issues": F.col("open_issues"),
    }
    if with_progress:
        task = metrics.project_task_metrics(f.projects, f.tasks, f.task_progress_updates).select(
            "project_id", "avg_completion_pct", "avg_progress_velocity")
        inputs = inputs.join(task, "project_id", "left")
        cols["avg_completion_pct"] = F.col("avg_completion_pct")
        cols["avg_progress_velocity"] = F.col("avg_progress_velocity")
    return calibration.metric_values(inputs, cols)


def metric_dispersion(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return calibration.metric_dispersion(_calibration_long(spark, feeds_dir, True))


def percentile_thresholds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return calibration.percentile_thresholds(_calibration_long(spark, feeds_dir, False))


def calibrate_and_rescore(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quartile cut points from the data, then every project rescored with them.

    Writes the cut points and the rescored table as a new version under
    ``out_dir``; returns the rescored rows.
    """
    out = out_dir or storage.run_dir(spark, "calibrated")
    cuts = calibration.percentile_thresholds(_calibration_long(spark, feeds_dir, False))
    sinks.write_table(cuts, os.path.join(out, "cut_points"))
    written_cuts = spark.read.parquet(os.path.join(out, "cut_points"))
    inputs = portfolio.shipped_inputs(_feeds(spark, feeds_dir))
    scored = calibration.apply_cuts(inputs, calibration.cut_points(written_cuts))
    sinks.write_table(scored.select("project_id", "risk_score", "risk_category"), os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))


# --- Reports -----------------------------------------------------------------------------------

def project_risk_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.project_risk_summary(_scored(spark, feeds_dir))


def contractor_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.contractor_performance(_scored(spark, feeds_dir))


def consultant_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.consultant_performance(_scored(spark, feeds_dir))


def location_risk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.location_risk(_scored(spark, feeds_dir))


def location_risk_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.location_risk_rollup(_scored(spark, feeds_dir))


def risk_overview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_overview(_scored(spark, feeds_dir))


def risk_category_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_category_counts(_scored(spark, feeds_dir))


def top_risky_projects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_risky_projects(_scored(spark, feeds_dir), 10)


def risk_spread(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_spread(_scored(spark, feeds_dir))


def risk_category_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_category_stats(_scored(spark, feeds_dir))


def risk_score_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_score_range(_scored(spark, feeds_dir))


def executive_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.executive_kpis(_scored(spark, feeds_dir))


def risk_delay_correlation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.risk_delay_correlation(_scored(spark, feeds_dir))


def early_warning(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return reports.early_warning(portfolio.shipped_scores(f), model.critical_path_risk(f.tasks, f.task_progress_updates))


def project_type_benchmark(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.project_type_benchmark(_feed(spark, feeds_dir, "projects"))


def task_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return reports.task_performance(f.tasks, f.task_progress_updates)


def issue_tracking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.issue_tracking(_feed(spark, feeds_dir, "issues_ncr_rfi"))


def weather_delay_analysis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return reports.weather_delay_analysis(f.weather_log, f.task_progress_updates)


def delay_root_causes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.delay_root_causes(_feed(spark, feeds_dir, "task_progress_updates"))


def delay_reason_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.delay_reason_trend(_feed(spark, feeds_dir, "task_progress_updates"))


def issue_audit_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.issue_audit_counts(_feed(spark, feeds_dir, "issues_ncr_rfi"))


def issue_closing_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return closing.issue_closing_times(_feed(spark, feeds_dir, "issues_ncr_rfi"),
                                       _feed(spark, feeds_dir, "issue_status_history"))


def weather_extension_claims(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return claims.weather_extension_claims(f.tasks, f.task_progress_updates, f.weather_log)


def earned_value_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return claims.earned_value_report(f.projects, f.tasks, f.task_progress_updates)


def delay_reason_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return cube.delay_reason_cube(f.projects, f.tasks, f.task_progress_updates)


def issue_stop_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return closing.issue_stop_days(*(_feed(spark, feeds_dir, name) for name in ("issues_ncr_rfi", "issue_status_history", "weather_log")))


# --- Audits ------------------------------------------------------------------------------------

def source_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.source_row_counts(_feeds(spark, feeds_dir).as_dict())


def constraint_violations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.constraint_violations(_feeds(spark, feeds_dir).as_dict())


def preview_progress(spark: SparkSession, feeds_dir: str) -> DataFrame:
    rows = model.distinct_progress(_feed(spark, feeds_dir, "task_progress_updates"))
    return quality.preview(rows, ["update_id", "update_date", *model.PROGRESS_COLUMNS[1:3],
                                  *model.PROGRESS_COLUMNS[4:]], 5)


def feed_validation_quarantine(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every feed, write rejected rows with their rules, count them per rule.

    Refuses to run when a feed's stored schema differs from its declared one.
    Rows that pass are written unchanged beside the quarantine.
    """
    out = out_dir or storage.run_dir(spark, "validation")
    feeds = load_feeds(spark, feeds_dir, strict=True).as_dict()
    validated = {name: quality.validate_feed(name, df, feeds["projects"], feeds["tasks"])
                 for name, df in feeds.items()}
    sinks.write_tables([(v, os.path.join(out, "validated", name), None) for name, v in validated.items()])
    written = {name: spark.read.parquet(os.path.join(out, "validated", name)) for name in validated}
    sinks.write_tables([(split(v), os.path.join(out, kind, name), None)
                        for name, v in written.items()
                        for kind, split in (("quarantine", quality.rejected_rows), ("passed", quality.passed_rows))])
    return quality.rule_counts({name: spark.read.parquet(os.path.join(out, "quarantine", name)) for name in written})


# --- Whole builds ------------------------------------------------------------------------------

def build_star_tables(feeds) -> dict[str, DataFrame]:
    """The three dimensions and four facts as lazy DataFrames."""
    return {
        "dim_projects": model.dim_projects(feeds.projects),
        "dim_tasks": model.dim_tasks(feeds.tasks),
        "dim_delay_reasons": model.dim_delay_reasons(feeds.task_progress_updates),
        "fact_project_metrics": portfolio.project_metrics_fact(feeds),
        "fact_task_progress": model.fact_task_progress(feeds.task_progress_updates),
        "fact_issues": model.fact_issues(feeds.issues_ncr_rfi),
        "fact_weather_impact": model.fact_weather_impact(feeds.weather_log),
    }


def report_views(spark: SparkSession, star_root: str) -> dict[str, DataFrame]:
    """The four report views over a written star schema."""
    fact = sinks.read_table(spark, os.path.join(star_root, "fact_project_metrics"))
    return {
        "vw_project_risk_summary": reports.project_risk_summary(fact),
        "vw_contractor_performance": reports.contractor_performance(fact),
        "vw_location_risk": reports.location_risk(fact),
        "vw_critical_path_risk": model.critical_path_risk(
            sinks.read_table(spark, os.path.join(star_root, "dim_tasks")),
            sinks.read_table(spark, os.path.join(star_root, "fact_task_progress"))),
    }


def star_schema_build(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the feeds, write the seven star tables, publish the views, count the rows written."""
    out = out_dir or storage.run_dir(spark, "star")
    feeds = load_feeds(spark, feeds_dir, strict=True)
    paths = sinks.write_star(build_star_tables(feeds), out)
    written = {name: sinks.read_table(spark, p) for name, p in paths.items()}
    sinks.register_views(spark, report_views(spark, out))
    return quality.table_row_counts(written)


def project_risk_refresh(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feeds to the scored 37-column project metrics fact, written as a table and read back."""
    out = out_dir or storage.run_dir(spark, "project_metrics")
    sinks.write_table(portfolio.project_metrics_fact(load_feeds(spark, feeds_dir)), out)
    return spark.read.parquet(out)


def rescore_project_metrics(spark: SparkSession, stored: str, out_dir: str | None = None) -> DataFrame:
    """Replace score and category in the metrics table stored at ``stored``, by the shipped model.

    Reads that table alone and leaves it as it is: every run writes a new version,
    in a folder of its own under ``out_dir``.
    """
    name = f"version-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    version = os.path.join(out_dir or storage.job_dir(spark, "rescored_metrics"), name)
    metrics = scoring.rescore(spark.read.parquet(stored), scoring.SHIPPED_MODEL).select(*portfolio.FACT_COLUMNS)
    sinks.write_table(metrics, version)
    return spark.read.parquet(version).select("project_id", "risk_score", "risk_category")


def csv_export(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump every star table to a CSV folder and count the data lines written."""
    out = out_dir or storage.run_dir(spark, "csv")
    tables = build_star_tables(load_feeds(spark, feeds_dir))
    paths = sinks.export_csv_tables(tables, out)
    counts = {name: sinks.read_csv_export(spark, paths[name], df.schema) for name, df in tables.items()}
    return quality.table_row_counts(counts)


def report_views_publish(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star schema and publish the four report views; returns the view catalogue."""
    out = out_dir or storage.run_dir(spark, "star")
    feeds = load_feeds(spark, feeds_dir, strict=True)
    sinks.write_star(build_star_tables(feeds), out)
    views = report_views(spark, out)
    sinks.register_views(spark, views)
    return quality.table_row_counts({name: spark.table(name) for name in views}) \
        .withColumnRenamed("table_name", "view_name")


# --- Time series -------------------------------------------------------------------------------

def task_completion_slippage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return timeseries.task_completion_slippage(f.tasks, f.task_progress_updates)


def progress_regressions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.progress_regressions(_feed(spark, feeds_dir, "task_progress_updates"))


def update_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.update_gaps(_feed(spark, feeds_dir, "task_progress_updates"))


def stalled_tasks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.stalled_tasks(_feed(spark, feeds_dir, "task_progress_updates"))


def stale_projects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return timeseries.stale_projects(f.projects, f.task_progress_updates)


def weather_stop_streaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.weather_stop_streaks(_feed(spark, feeds_dir, "weather_log"))


def issue_running_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.issue_running_totals(_feed(spark, feeds_dir, "issues_ncr_rfi"))


def completion_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.completion_forecast(_feed(spark, feeds_dir, "task_progress_updates"))


def rainfall_anomaly_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.rainfall_anomaly_days(_feed(spark, feeds_dir, "weather_log"))


def duplicate_report_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.duplicate_report_audit(_feed(spark, feeds_dir, "task_progress_updates"))


def project_progress_curve(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.project_progress_curve(_feed(spark, feeds_dir, "task_progress_updates"))


# --- Approximate and sampled -------------------------------------------------------------------

def approx_tasks_by_reason(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_tasks_by_reason(_feed(spark, feeds_dir, "task_progress_updates"))


def approx_slip_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return approx.approx_slip_quantiles(f.tasks, f.task_progress_updates)


def approx_blocking_heavy_tasks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.blocking_heavy_tasks(_feed(spark, feeds_dir, "task_progress_updates"))


def sampled_report_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.sampled_report_audit(_feed(spark, feeds_dir, "task_progress_updates"))


# --- Learned -----------------------------------------------------------------------------------

def _project_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return learn.project_features(f.projects, f.tasks, f.task_progress_updates, f.issues_ncr_rfi,
                                  f.weather_log, f.task_dependencies)


def delay_risk_classifier(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return learn.delay_risk_classifier(_project_features(spark, feeds_dir))


def task_overrun_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return learn.task_overrun_model(f.tasks, f.task_progress_updates)


def project_segmentation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return learn.project_segmentation(_project_features(spark, feeds_dir))


# --- Dependency network ------------------------------------------------------------------------

def dependency_depth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return graph.dependency_depth(_feed(spark, feeds_dir, "task_dependencies"))


def dependency_critical_path(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return graph.dependency_critical_path(f.tasks, f.task_dependencies)


def dependency_cycles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return graph.dependency_cycles(_feed(spark, feeds_dir, "task_dependencies"))


def blocked_downstream_impact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return graph.blocked_downstream_impact(f.tasks, model.latest_task_status(f.task_progress_updates),
                                           f.task_dependencies)


def task_float(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return schedule.task_float(f.tasks, f.task_dependencies)


def project_finish_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return schedule.project_finish_forecast(f.projects, f.tasks, f.task_progress_updates, f.task_dependencies)


# --- Streams -----------------------------------------------------------------------------------

def blocked_reports_weekly_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.blocked_reports_weekly_stream(spark, feeds_dir)


def weather_stop_alert_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.weather_stop_alert_stream(spark, feeds_dir)


def issue_intake_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.issue_intake_stream(spark, feeds_dir)


def latest_status_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.latest_status_stream(spark, feeds_dir)


def progress_stream_upsert(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.progress_stream_upsert(spark, feeds_dir)


def project_risk_live(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return streams.project_risk_live(spark, feeds_dir)


def issue_burst_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return issues.issue_burst_stream(spark, feeds_dir)


def issue_blocking_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return issues.issue_blocking_stream(spark, feeds_dir)


def high_risk_alert_stream(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return alerts.high_risk_alert_stream(spark, feeds_dir)


# --- Score history -----------------------------------------------------------------------------

def project_risk_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = _feeds(spark, feeds_dir)
    return history.project_risk_history(f.projects, f.tasks, f.task_progress_updates, f.issues_ncr_rfi, f.weather_log,
                                        _feed(spark, feeds_dir, "issue_status_history"),
                                        _feed(spark, feeds_dir, "project_end_history"))


def risk_score_backtest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return history.risk_score_backtest(project_risk_history(spark, feeds_dir), _feed(spark, feeds_dir, "projects"))


def project_risk_projection(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return projection.project_risk_projection(project_risk_history(spark, feeds_dir), _feed(spark, feeds_dir, "projects"))


def risk_category_changes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return history.risk_category_changes(project_risk_history(spark, feeds_dir))

