"""Time-ordered views of the feeds: slippage, stalls, gaps, streaks, curves.

Windows here are partitioned by task or by project *after* the rows have been
reduced to something bounded by the calendar (one row per task report, per
stop day, per month or per week). No window sorts a project's raw rows, so a
project holding a large share of the feed never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between, half_up_mean, to_units
from sitepulse.operators import model


def _report_order() -> list[Column]:
    """Oldest first: update_date, then update_id, then the other columns for repeatability."""
    return [F.col("update_date").asc(), F.col("update_id").asc(),
            F.col("actual_pct_complete").asc_nulls_first(), F.col("planned_pct_complete").asc_nulls_first(),
            F.col("status_flag").asc_nulls_first(), F.col("delay_reason_code").asc_nulls_first(),
            F.col("project_id").asc(), F.col("actual_start_date").asc_nulls_first(),
            F.col("actual_finish_date").asc_nulls_first(), F.col("remarks").asc_nulls_first()]


def task_completion_slippage(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per completed task: first completion date and days after the planned end."""
    per_task = updates.groupBy("task_id").agg(
        F.min(F.when(L.is_label("status_flag", "Completed"), F.col("update_date"))).alias("completed_on"),
        F.min("actual_start_date").alias("_started"))
    done = per_task.where(F.col("completed_on").isNotNull())
    joined = tasks.select("task_id", "project_id", "planned_end_date").join(done, "task_id", "inner")
    return joined.select(
        "task_id", "project_id", "planned_end_date", "completed_on",
        days_between("completed_on", "planned_end_date").alias("slip_days"),
        days_between("completed_on", "_started").alias("actual_days"))


def progress_regressions(updates: DataFrame) -> DataFrame:
    """Reports whose actual progress fell below the task's previous report."""
    rows = model.distinct_progress(updates, by=["task_id"])
    w = Window.partitionBy("task_id").orderBy(*_report_order())
    prev = rows.withColumn("previous_pct", F.lag("actual_pct_complete").over(w))
    hit = prev.where(F.col("previous_pct").isNotNull() & F.col("actual_pct_complete").isNotNull()
                     & (F.col("actual_pct_complete") < F.col("previous_pct")))
    return hit.select("update_id", "task_id", "project_id", "update_date", "previous_pct",
                      F.col("actual_pct_complete").alias("actual_pct"),
                      (F.col("previous_pct") - F.col("actual_pct_complete")).cast("decimal(10,2)").alias("drop_pct"))


def update_gaps(updates: DataFrame, min_gap_days: int = 14) -> DataFrame:
    """Gaps of more than ``min_gap_days`` between a task's consecutive report dates."""
    dates = updates.select("task_id", "update_date").distinct()
    w = Window.partitionBy("task_id").orderBy("update_date")
    with_prev = dates.withColumn("gap_start", F.lag("update_date").over(w))
    gaps = with_prev.where(F.col("gap_start").isNotNull()).select(
        "task_id", "gap_start", F.col("update_date").alias("gap_end"),
        days_between("update_date", "gap_start").alias("gap_days"))
    return gaps.where(F.col("gap_days") > min_gap_days)


def stalled_tasks(updates: DataFrame, min_reports: int = 4) -> DataFrame:
    """Unfinished tasks whose actual progress has not moved over their last reports.

    Runs of equal values are numbered with a running sum of change markers
    (gaps and islands); the trailing run is the one with the highest number.
    """
    rows = model.distinct_progress(updates, by=["task_id"])
    w = Window.partitionBy("task_id").orderBy(*_report_order())
    actual = F.col("actual_pct_complete")
    prev = F.lag(actual).over(w)
    first = F.row_number().over(w) == 1
    changed = first | actual.isNull() | prev.isNull() | (actual != prev)
    runs = rows.withColumn("_chg", F.when(changed, 1).otherwise(0)) \
        .withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last = Window.partitionBy("task_id")
    tail = runs.withColumn("_last_run", F.max("_run").over(last)).where(F.col("_run") == F.col("_last_run"))
    agg = tail.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("reports_in_run"),
        F.min("update_date").alias("stalled_since"),
        F.max(F.struct(F.col("update_date"), F.col("update_id"), F.col("actual_pct_complete"),
                       F.col("planned_pct_complete"), F.col("status_flag"), F.col("delay_reason_code"),
                       F.col("project_id"))).alias("_last"))
    stalled = agg.where(
        (F.col("reports_in_run") >= min_reports) & F.col("_last.actual_pct_complete").isNotNull()
        & (F.col("_last.actual_pct_complete") < 100) & ~L.is_label(F.col("_last.status_flag"), "Completed"))
    return stalled.select("task_id", F.col("_last.project_id").alias("project_id"),
                          F.col("_last.actual_pct_complete").alias("stalled_pct"), "stalled_since",
                          "reports_in_run", F.col("_last.update_date").alias("last_update_date"))


def stale_projects(projects: DataFrame, updates: DataFrame, stale_after_days: int = 14) -> DataFrame:
    """Each project's last report date, days since then as of the feed's latest date, a stale flag.

    The feed's latest date is a scalar subquery (one value broadcast to every task).
    """
    as_of = updates.select(F.max("update_date")).scalar()
    last = updates.groupBy("project_id").agg(F.max("update_date").alias("last_update_date"))
    joined = projects.select("project_id").join(last, "project_id", "left")
    since = days_between(as_of, F.col("last_update_date"))
    return joined.select("project_id", "last_update_date", since.alias("days_since_last"),
                         (F.col("last_update_date").isNull() | (since > stale_after_days)).alias("is_stale"))


def weather_stop_streaks(weather: DataFrame) -> DataFrame:
    """Per project: stop days and the longest run of consecutive stop days.

    Stop days are first reduced to distinct (project, date), which is bounded by
    the calendar; consecutive days share date − row_number as their island key.
    """
    days = weather.where(L.is_label("work_stop_flag", "Y")).select("project_id", "date").distinct()
    w = Window.partitionBy("project_id").orderBy("date")
    islands = days.withColumn("_island", F.date_sub("date", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("project_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start"), F.max("date").alias("_end"))
    per_project = streaks.groupBy("project_id").agg(
        F.sum("_len").alias("stop_days"),
        F.min(F.struct((-F.col("_len")).alias("neg_len"), F.col("_start"), F.col("_end"))).alias("_best"))
    return per_project.select(
        "project_id", F.col("stop_days").cast("bigint").alias("stop_days"),
        (-F.col("_best.neg_len")).cast("int").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"), F.col("_best._end").alias("streak_end"))


def issue_running_totals(issues: DataFrame) -> DataFrame:
    """Per project and month: issues reported and running totals of all and still-open issues."""
    monthly = issues.where(F.col("reported_date").isNotNull()).groupBy(
        "project_id", F.trunc("reported_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("issues_in_month"),
        F.count_if(L.is_label("issue_status", "Open")).alias("_open"))
    w = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("project_id", "month", "issues_in_month",
                          F.sum("issues_in_month").over(w).cast("bigint").alias("cumulative_issues"),
                          F.sum("_open").over(w).cast("bigint").alias("cumulative_open"))


def completion_forecast(updates: DataFrame) -> DataFrame:
    """Forecast finish of each unfinished task by extending its progress rate.

    First and last reports come from min/max aggregates (partial, map-side), not
    a per-task sort.
    """
    rows = model.distinct_progress(updates).where(F.col("actual_pct_complete").isNotNull())
    key = F.struct(F.col("update_date"), F.col("update_id"), F.col("actual_pct_complete"),
                   F.col("planned_pct_complete"), F.col("status_flag"), F.col("delay_reason_code"))
    agg = rows.groupBy("task_id").agg(F.min(key).alias("_first"), F.max(key).alias("_last"),
                                      F.count(F.lit(1)).alias("_n"))
    unfinished = agg.where((F.col("_n") >= 2) & (F.col("_last.actual_pct_complete") < 100)
                           & ~L.is_label(F.col("_last.status_flag"), "Completed"))
    span = days_between(F.col("_last.update_date"), F.col("_first.update_date"))
    rate = F.when(span != 0, (F.col("_last.actual_pct_complete") - F.col("_first.actual_pct_complete")).cast("double")
                  / span.cast("double"))
    # hundredths of a percent keep the day count exact where the rate has no finite form
    done = ((F.col("_last.actual_pct_complete") - F.col("_first.actual_pct_complete")) * 100).cast("long")
    left = ((100 - F.col("_last.actual_pct_complete")) * 100).cast("long") * span
    out = unfinished.select("task_id", F.col("_last.update_date").alias("last_update_date"),
                            F.col("_last.actual_pct_complete").alias("last_pct"), rate.alias("rate_per_day"),
                            left.alias("_left"), done.alias("_done"))
    return out.withColumn("forecast_finish", F.when(F.col("rate_per_day") > 0, F.date_add(
        "last_update_date", F.expr("(_left + _done - 1) div _done").cast("int")))).drop("_left", "_done")


def rainfall_anomaly_days(weather: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings whose rainfall exceeds the site mean by more than ``sigmas`` standard deviations."""
    rain = F.col("rainfall_mm")
    readings = weather.where(rain.isNotNull())
    stats = readings.groupBy("project_id").agg(F.count(rain).alias("_n"), F.avg(rain.cast("double")).alias("_mean"),
                                               F.stddev_samp(rain.cast("double")).alias("_sd"))
    usable = stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    joined = readings.join(usable, "project_id", "inner")
    z = (rain.cast("double") - F.col("_mean")) / F.col("_sd")
    return joined.where(rain.cast("double") > F.col("_mean") + sigmas * F.col("_sd")).select(
        "weather_id", "project_id", "date", "rainfall_mm", z.alias("z_score"))


def duplicate_report_audit(updates: DataFrame) -> DataFrame:
    """Per project: exact repeated rows, task-days reported under several ids, ids with differing rows."""
    cols = model.PROGRESS_COLUMNS
    contents = updates.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = contents.groupBy("project_id").agg(F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    same_day = (contents.select("project_id", "task_id", "update_date", "update_id").distinct()
                .groupBy("project_id", "task_id", "update_date").agg(F.count(F.lit(1)).alias("_ids"))
                .where("_ids >= 2").groupBy("project_id").agg(F.count(F.lit(1)).alias("same_day_reports")))
    conflicting = (contents.groupBy("project_id", "update_id").agg(F.count(F.lit(1)).alias("_versions"))
                   .where("_versions >= 2").groupBy("project_id").agg(F.count(F.lit(1)).alias("conflicting_ids")))
    joined = repeated.join(same_day, "project_id", "full_outer").join(conflicting, "project_id", "full_outer")
    out = joined.select("project_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                        for c in ["repeated_rows", "same_day_reports", "conflicting_ids"]])
    return out.where((F.col("repeated_rows") > 0) | (F.col("same_day_reports") > 0) | (F.col("conflicting_ids") > 0))


def project_progress_curve(updates: DataFrame) -> DataFrame:
    """Weekly planned-versus-actual curve per project from each task's latest report as of week end.

    A task's latest report within a week holds until its next reporting week,
    so each (project, task, week) contributes only the change from its previous
    state; a running sum over the project's weeks (bounded by the calendar)
    rebuilds the totals without expanding tasks × weeks.
    """
    week = F.date_trunc("week", F.col("update_date")).cast("date")
    rows = updates.withColumn("week_start", week)
    key = F.struct(F.col("update_date"), F.col("update_id"), F.col("actual_pct_complete"),
                   F.col("planned_pct_complete"), F.col("status_flag"), F.col("delay_reason_code"))
    weekly = rows.groupBy("project_id", "task_id", "week_start").agg(F.max(key).alias("_r"))
    planned_u, actual_u = to_units(F.col("_r.planned_pct_complete"), 2), to_units(F.col("_r.actual_pct_complete"), 2)
    state = weekly.select("project_id", "task_id", "week_start",
                          F.coalesce(planned_u, F.lit(0)).alias("_pu"), planned_u.isNotNull().cast("long").alias("_pn"),
                          F.coalesce(actual_u, F.lit(0)).alias("_au"), actual_u.isNotNull().cast("long").alias("_an"))
    tw = Window.partitionBy("project_id", "task_id").orderBy("week_start")
    deltas = state.select(
        "project_id", "week_start",
        F.when(F.lag("week_start").over(tw).isNull(), 1).otherwise(0).alias("_dt"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(tw), F.lit(0))).alias(c) for c in ["_pu", "_pn", "_au", "_an"]])
    per_week = deltas.groupBy("project_id", "week_start").agg(*[F.sum(c).alias(c) for c in ["_dt", "_pu", "_pn", "_au", "_an"]])
    span = per_week.groupBy("project_id").agg(F.min("week_start").alias("_lo"), F.max("week_start").alias("_hi"))
    weeks = span.select("project_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = weeks.join(per_week, ["project_id", "week_start"], "left")
    cw = Window.partitionBy("project_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select("project_id", "week_start",
                           *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(cw).alias(c) for c in ["_dt", "_pu", "_pn", "_au", "_an"]])
    return totals.select("project_id", "week_start", F.col("_dt").cast("bigint").alias("tasks_reporting"),
                         half_up_mean("_pu", "_pn", 2, 2).alias("avg_planned_pct"),
                         half_up_mean("_au", "_an", 2, 2).alias("avg_actual_pct"))
