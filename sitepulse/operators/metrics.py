"""Per-project metrics and the 37-column project metrics fact.

Each aggregate groups one feed by project_id with a partial (map-side)
aggregation, so a hot project costs one small row per map task, not a skewed
shuffle. The six aggregates are computed before joining (joining raw children
first would multiply rows), and all share the project_id key so the joins
reuse one hash partitioning; AQE turns them into broadcasts when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import half_up_mean, half_up_ratio, to_units
from sitepulse.operators import model


def _zero(c: str, kind: str = "bigint"):
    return F.coalesce(F.col(c), F.lit(0).cast(kind)).cast(kind).alias(c)


def task_counts(tasks: DataFrame) -> DataFrame:
    """total_tasks and critical_tasks_count per task's own project."""
    return tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.count_if(L.is_label("critical_flag", "Y")).alias("critical_tasks_count"),
    )


def task_progress(updates: DataFrame) -> DataFrame:
    """Completion, velocity and status counts over each task's latest report.

    Grouped by the latest report's project_id. Also returns the unrounded mean
    velocity (``velocity_raw``) and the exact sums the stored means come from.
    """
    latest = model.latest_reports(updates)
    actual, planned = F.col("actual_pct_complete"), F.col("planned_pct_complete")
    ratio = F.when((planned > 0) & actual.isNotNull(), actual / planned)
    status = L.canonical("status_flag", L.TASK_STATUSES)
    agg = latest.groupBy("project_id").agg(
        F.sum(to_units(actual, 2)).alias("_actual_units"),
        F.count(actual).alias("_actual_n"),
        F.avg(ratio).alias("velocity_raw"),
        F.count_if(status == "Blocked").alias("blocked_tasks_count"),
        F.count_if(status == "Completed").alias("completed_tasks_count"),
        F.count_if(status == "In Progress").alias("in_progress_tasks_count"),
    )
    return agg.select(
        "project_id",
        half_up_mean("_actual_units", "_actual_n", 2, 2).alias("avg_completion_pct"),
        F.round("velocity_raw", 3).cast("decimal(10,3)").alias("avg_progress_velocity"),
        "velocity_raw",
        "blocked_tasks_count", "completed_tasks_count", "in_progress_tasks_count",
    )


def delay_counts(updates: DataFrame) -> DataFrame:
    """Distinct reports per project citing each known delay reason.

    Only reports citing one of the four reasons can count, so the others are
    dropped before the exact-repeat shuffle.
    """
    known = F.lower(L.trimmed("delay_reason_code")).isin([r.lower() for r in L.DELAY_REASONS])
    return reason_counts(model.distinct_progress(updates.where(known)))


def reason_counts(reports: DataFrame) -> DataFrame:
    """Rows per project citing each known delay reason."""
    return reports.groupBy("project_id").agg(
        F.count_if(L.is_label("delay_reason_code", "Material Delay")).alias("material_delay_count"),
        F.count_if(L.is_label("delay_reason_code", "Labour Shortage")).alias("labour_shortage_count"),
        F.count_if(L.is_label("delay_reason_code", "Weather Impact")).alias("weather_impact_count"),
        F.count_if(L.is_label("delay_reason_code", "Approval Pending")).alias("approval_pending_count"),
    )


def issue_counts(issues: DataFrame) -> DataFrame:
    """Issue totals, severity, status and type counts and mean approval delay."""
    delay = F.col("approval_delay_days")
    agg = issues.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_if(L.is_label("severity", "High")).alias("high_severity_issues"),
        F.count_if(L.is_label("issue_status", "Open")).alias("open_issues"),
        F.sum(delay.cast("long")).alias("_delay_sum"),
        F.count(delay).alias("_delay_n"),
        F.count_if(L.is_label("issue_type", "NCR")).alias("ncr_count"),
        F.count_if(L.is_label("issue_type", "RFI")).alias("rfi_count"),
        F.count_if(L.is_label("issue_type", "Safety")).alias("safety_count"),
    )
    return agg.select(
        "project_id", "total_issues", "high_severity_issues", "open_issues",
        half_up_mean("_delay_sum", "_delay_n", 0, 2).alias("avg_approval_delay_days"),
        "ncr_count", "rfi_count", "safety_count",
    )


def weather_counts(weather: DataFrame) -> DataFrame:
    """Work-stop rows, severe-weather rows and mean rainfall per project."""
    rain = F.col("rainfall_mm")
    agg = weather.groupBy("project_id").agg(
        F.count_if(L.is_label("work_stop_flag", "Y")).alias("work_stop_days"),
        F.count_if(L.is_label("weather_severity", "Severe")).alias("severe_weather_days"),
        F.sum(to_units(rain, 2)).alias("_rain_units"),
        F.count(rain).alias("_rain_n"),
    )
    return agg.select("project_id", "work_stop_days", "severe_weather_days",
                      half_up_mean("_rain_units", "_rain_n", 2, 2).alias("avg_rainfall"))


def dependency_counts(dependencies: DataFrame) -> DataFrame:
    """Distinct dependency rows flagged critical, per project."""
    return dependencies.dropDuplicates().groupBy("project_id").agg(
        F.count_if(L.is_label("critical_dependency_flag", "Y")).alias("critical_dependencies"))


def _per_project(projects: DataFrame, agg: DataFrame, zero_cols: dict[str, str]) -> DataFrame:
    joined = projects.select("project_id").join(agg, "project_id", "left")
    return joined.select("project_id", *[_zero(c, k) for c, k in zero_cols.items()])


def project_task_metrics(projects: DataFrame, tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per project: task counts and latest-report completion, velocity and status counts."""
    joined = (projects.select("project_id")
              .join(task_counts(tasks), "project_id", "left")
              .join(task_progress(updates), "project_id", "left"))
    return joined.select(
        "project_id",
        _zero("total_tasks"), _zero("critical_tasks_count"),
        _zero("avg_completion_pct", "decimal(10,2)"), _zero("avg_progress_velocity", "decimal(10,3)"),
        _zero("blocked_tasks_count"), _zero("completed_tasks_count"), _zero("in_progress_tasks_count"),
    )


def project_delay_counts(projects: DataFrame, updates: DataFrame) -> DataFrame:
    """Per project: distinct reports citing each of the four known reasons."""
    return _per_project(projects, delay_counts(updates), {
        "material_delay_count": "bigint", "labour_shortage_count": "bigint",
        "weather_impact_count": "bigint", "approval_pending_count": "bigint"})


def project_issue_metrics(projects: DataFrame, issues: DataFrame) -> DataFrame:
    """Per project: issue totals, severity, status, type counts and mean approval delay."""
    return _per_project(projects, issue_counts(issues), {
        "total_issues": "bigint", "high_severity_issues": "bigint", "open_issues": "bigint",
        "avg_approval_delay_days": "decimal(10,2)", "ncr_count": "bigint", "rfi_count": "bigint",
        "safety_count": "bigint"})


def project_weather_metrics(projects: DataFrame, weather: DataFrame) -> DataFrame:
    """Per project: work-stop days, severe-weather days and mean rainfall."""
    return _per_project(projects, weather_counts(weather), {
        "work_stop_days": "bigint", "severe_weather_days": "bigint", "avg_rainfall": "decimal(10,2)"})


def project_dependency_counts(projects: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per project: distinct dependency rows flagged critical."""
    return _per_project(projects, dependency_counts(dependencies), {"critical_dependencies": "bigint"})


METRIC_COLUMNS = [
    "total_tasks", "critical_tasks_count", "avg_completion_pct", "avg_progress_velocity",
    "blocked_tasks_count", "completed_tasks_count", "in_progress_tasks_count",
    "material_delay_count", "labour_shortage_count", "weather_impact_count", "approval_pending_count",
    "total_issues", "high_severity_issues", "open_issues", "avg_approval_delay_days",
    "ncr_count", "rfi_count", "safety_count",
    "work_stop_days", "severe_weather_days", "avg_rainfall", "critical_dependencies",
]

PROJECT_COLUMNS = [
    "project_id", "project_name", "project_type", "client_type", "state", "city", "contractor_name",
    "consultant_name", "current_project_status", "actual_delay_days", "delay_percentage",
    "contract_duration_days", "project_value_cr",
]

_METRIC_TYPES = {c: "bigint" for c in METRIC_COLUMNS}
_METRIC_TYPES.update({"avg_completion_pct": "decimal(10,2)", "avg_progress_velocity": "decimal(10,3)",
                      "avg_approval_delay_days": "decimal(10,2)", "avg_rainfall": "decimal(10,2)"})


def joined_metrics(projects: DataFrame, tasks: DataFrame, updates: DataFrame, issues: DataFrame,
                   weather: DataFrame, dependencies: DataFrame | None) -> DataFrame:
    """Every project with its six aggregates, before zero-filling.

    Missing aggregates stay NULL; ``velocity_raw`` is the unrounded mean
    velocity. Both the first-generation score and the stored fact read this.
    """
    dims = model.dim_projects(projects).select(*PROJECT_COLUMNS)
    out = (dims.join(task_counts(tasks), "project_id", "left")
           .join(task_progress(updates), "project_id", "left")
           .join(delay_counts(updates), "project_id", "left")
           .join(issue_counts(issues), "project_id", "left")
           .join(weather_counts(weather), "project_id", "left"))
    if dependencies is not None:
        out = out.join(dependency_counts(dependencies), "project_id", "left")
    else:
        out = out.withColumn("critical_dependencies", F.lit(None).cast("bigint"))
    return out


def project_metrics(joined: DataFrame) -> DataFrame:
    """Zero-fill the joined aggregates into the 35 stored (unscored) columns."""
    return joined.select(*PROJECT_COLUMNS, *[_zero(c, _METRIC_TYPES[c]) for c in METRIC_COLUMNS])


def blocked_pct(blocked: str = "blocked_tasks_count", total: str = "total_tasks", scale: int = 2):
    """100 × blocked / total rounded half-up; NULL without tasks."""
    return half_up_ratio(F.col(blocked) * 100, F.col(total), scale)
