"""The star schema: cleaned dimensions and detail facts built from the feeds.

Every function takes raw feed DataFrames and returns a DataFrame; nothing here
collects or writes. Row-level work is a projection (no shuffle); only the
distinct progress rows, the reason dimension and the latest-report window
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between, half_up_ratio
from sitepulse.functions.ordering import sequential_ids

PROGRESS_COLUMNS = [
    "update_id", "task_id", "project_id", "update_date", "planned_pct_complete", "actual_pct_complete",
    "actual_start_date", "actual_finish_date", "status_flag", "delay_reason_code", "remarks",
]

#: Reports that a task looks through for repeats: in tables of up to 200 such shares, and in larger ones.
FEW_REPORTS, MOST_REPORTS = 50_000, 2_000_000


def _flag(cond: Column) -> Column:
    """A 0/1 TINYINT that is 0 when the condition is NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def parse_finish_date(c: Column | str) -> Column:
    """Finish date text to DATE: YYYY-MM-DD or DD/MM/YYYY; anything else NULL."""
    t = L.trimmed(F.col(c) if isinstance(c, str) else c)
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def _shares(rows: int) -> int:
    """Among how many tasks to deal ``rows`` reports, so that what one task holds stays small.

    Up to 200 shares are written as the rows come; for more, Spark first sorts all rows that
    a task reads. So shares grow to ``MOST_REPORTS`` before there are more of them.
    """
    return max(1, min(200, rows // FEW_REPORTS), rows // MOST_REPORTS)


def distinct_progress(updates: DataFrame, by: list[str] = PROGRESS_COLUMNS) -> DataFrame:
    """Progress rows with exact repeats collapsed (differing rows sharing an id are kept).

    Repeats are few, so looking for them before the shuffle would only make every task
    hold all rows it reads. Dealt out first, a task holds its share of the rows. The reports
    are counted for that, as Spark would merge shares by their compressed size, which says
    little about the memory they take. Dealt out ``by`` task_id, all reports of a task stay
    together, and windows over them need no other shuffle.
    """
    return updates.select(*PROGRESS_COLUMNS).repartition(_shares(updates.count()), *by).dropDuplicates()


def dim_projects(projects: DataFrame) -> DataFrame:
    """Project dimension with delay days, actual duration and delay percentage."""
    delay = days_between("revised_end_date", "planned_end_date")
    return projects.select(
        "project_id",
        "project_name",
        L.canonical("project_type", L.PROJECT_TYPES).alias("project_type"),
        L.canonical("client_type", L.CLIENT_TYPES).alias("client_type"),
        L.trimmed("state").alias("state"),
        L.trimmed("city").alias("city"),
        L.trimmed("contractor_name").alias("contractor_name"),
        L.trimmed("consultant_name").alias("consultant_name"),
        "start_date", "planned_end_date", "revised_end_date",
        "contract_duration_days",
        "project_value_cr",
        L.canonical("current_project_status", L.PROJECT_STATUSES).alias("current_project_status"),
        delay.alias("actual_delay_days"),
        days_between("revised_end_date", "start_date").alias("actual_duration_days"),
        half_up_ratio(delay * 100, F.col("contract_duration_days"), 2).alias("delay_percentage"),
    )


def dim_tasks(tasks: DataFrame) -> DataFrame:
    """Task dimension: all eleven columns, category and critical flag cleaned."""
    return tasks.select(
        "task_id", "project_id", "wbs_level", "task_name",
        L.canonical("task_category", L.TASK_CATEGORIES).alias("task_category"),
        "planned_start_date", "planned_end_date", "planned_duration_days", "task_weight_pct",
        L.flag_upper("critical_flag").alias("critical_flag"),
        "baseline_sequence_no",
    )


def dim_delay_reasons(updates: DataFrame) -> DataFrame:
    """One row per reason code seen in the reports, numbered in code-point order."""
    codes = (updates.select(L.reason_code("delay_reason_code").alias("reason_code"))
             .where(F.col("reason_code").isNotNull())
             .distinct())
    numbered = sequential_ids(codes, [F.col("reason_code")], "reason_id")
    return numbered.select(
        "reason_id",
        "reason_code",
        F.col("reason_code").alias("reason_description"),
        L.reason_category("reason_code").alias("reason_category"),
    )


def clean_progress_updates(updates: DataFrame) -> DataFrame:
    """Cleaned progress feed, one row per input row (repeats kept).

    Text is trimmed with blanks as NULL, status and reason labels take their
    known spelling (the word None is kept), the finish date is parsed.
    Applying it to its own output changes nothing.
    """
    return updates.select(
        "update_id", "task_id", "project_id", "update_date", "planned_pct_complete", "actual_pct_complete",
        "actual_start_date",
        parse_finish_date("actual_finish_date").alias("actual_finish_date"),
        L.canonical("status_flag", L.TASK_STATUSES).alias("status_flag"),
        L.canonical("delay_reason_code", L.REPORT_REASONS).alias("delay_reason_code"),
        L.blank_to_null("remarks").alias("remarks"),
    )


def fact_task_progress(updates: DataFrame) -> DataFrame:
    """Progress fact: one row per distinct report with variance, velocity and flags."""
    return distinct_progress(updates).select(*progress_fact_columns())


def progress_fact_columns() -> list[Column | str]:
    """The progress fact's columns, from those of a raw report."""
    actual, planned = F.col("actual_pct_complete"), F.col("planned_pct_complete")
    return [
        "update_id", "task_id", "project_id", "update_date", "planned_pct_complete", "actual_pct_complete",
        "actual_start_date",
        parse_finish_date("actual_finish_date").alias("actual_finish_date"),
        L.canonical("status_flag", L.TASK_STATUSES).alias("status_flag"),
        L.canonical("delay_reason_code", L.REPORT_REASONS).alias("delay_reason_code"),
        "remarks",
        (actual - planned).cast("decimal(10,2)").alias("progress_variance"),
        F.when(planned > 0, F.round(actual / planned, 3)).cast("decimal(10,3)").alias("progress_velocity"),
        days_between("update_date", "actual_start_date").alias("days_since_start"),
        _flag(actual >= 100).alias("is_completed"),
        _flag(actual < planned).alias("is_delayed"),
    ]


def fact_issues(issues: DataFrame) -> DataFrame:
    """Issue fact with an open flag and a severity score; resolved_date dropped."""
    severity = L.canonical("severity", L.SEVERITIES)
    status = L.canonical("issue_status", L.ISSUE_STATUSES)
    return issues.select(
        "issue_id", "project_id", "task_id",
        L.canonical("issue_type", L.ISSUE_TYPES).alias("issue_type"),
        severity.alias("severity"),
        "reported_date", "approval_delay_days",
        status.alias("issue_status"),
        _flag(status == "Open").alias("is_open"),
        F.when(severity == "High", 3).when(severity == "Medium", 2).when(severity == "Low", 1)
         .otherwise(0).cast("int").alias("severity_score"),
    )


def fact_weather_impact(weather: DataFrame) -> DataFrame:
    """Weather fact with stop, severity, heavy-rain and extreme-temperature indicators."""
    severity = L.canonical("weather_severity", L.WEATHER_SEVERITIES)
    stop = L.canonical("work_stop_flag", L.FLAGS)
    temp = F.col("temperature_c")
    return weather.select(
        "weather_id", "project_id", "date", "rainfall_mm", "temperature_c",
        severity.alias("weather_severity"),
        stop.alias("work_stop_flag"),
        _flag(stop == "Y").alias("work_stopped"),
        F.when(severity == "Severe", 3).when(severity == "Moderate", 2).otherwise(1).cast("int")
         .alias("severity_score"),
        _flag(F.col("rainfall_mm") > 100).alias("heavy_rainfall_flag"),
        _flag((temp > 40) | (temp < 5)).alias("extreme_temp_flag"),
    )


def latest_order() -> list[Column]:
    """Newest first: greatest update_date, then greatest update_id, then the rest for repeatability."""
    return [F.col("update_date").desc(), F.col("update_id").desc(),
            F.col("actual_pct_complete").desc_nulls_last(), F.col("planned_pct_complete").desc_nulls_last(),
            F.col("status_flag").desc_nulls_last(), F.col("delay_reason_code").desc_nulls_last(),
            F.col("project_id").desc()]


def latest_reports(updates: DataFrame) -> DataFrame:
    """The newest raw report row of every task (labels not yet cleaned).

    A row_number window per task; Catalyst adds a group limit before the
    shuffle, so at most one row per task leaves each map task.
    """
    w = Window.partitionBy("task_id").orderBy(*latest_order())
    return (updates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_task_status(updates: DataFrame) -> DataFrame:
    """Newest report per task with both percentages, status and reason, labels cleaned."""
    return latest_reports(updates).select(
        "task_id", "project_id", "update_date", "planned_pct_complete", "actual_pct_complete",
        L.canonical("status_flag", L.TASK_STATUSES).alias("status_flag"),
        L.canonical("delay_reason_code", L.REPORT_REASONS).alias("delay_reason_code"),
    )


def critical_path_risk(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Critical-path tasks with their latest status and a risk level."""
    critical = (tasks.where(L.is_label("critical_flag", "Y"))
                .select("task_id", "project_id", "task_name",
                        L.canonical("task_category", L.TASK_CATEGORIES).alias("task_category")))
    latest = latest_task_status(updates).select("task_id", "actual_pct_complete", "status_flag", "delay_reason_code")
    joined = critical.join(latest, "task_id", "inner")
    return joined.select(
        "project_id", "task_id", "task_name", "task_category",
        F.lit("Y").alias("critical_flag"),
        "actual_pct_complete", "status_flag", "delay_reason_code",
        F.when(F.col("status_flag") == "Blocked", "Critical Risk")
         .when(F.col("actual_pct_complete") < 50, "High Risk")
         .otherwise("Medium Risk").alias("risk_level"),
    )


def dim_date(projects: DataFrame) -> DataFrame:
    """One row per day from the first project start to the last revised end.

    The span is one aggregate row; the days are generated by exploding that
    range, so the output grows with the calendar, not with the feeds.
    """
    span = projects.agg(F.min("start_date").alias("lo"), F.max("revised_end_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))) \
        .select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday"),
    )
