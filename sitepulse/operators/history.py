"""Weekly as-of history of the shipped score, and the periods each category held.

As of the Sunday ending each week, a project's inputs are: delay days by the
forecast that held then, the share of its tasks whose latest report so far is
Blocked, the weather rows logged so far with work stopped, and the issues whose
latest status change so far is Open. Nothing dated later is used.

Each input changes only in weeks with new rows. A task's latest report of a
week holds until a later week's report replaces it, so each (task, week)
contributes the change of its (project, blocked) state; summing the changes
per (project, week) and running a cumulative sum over the project's weeks
(bounded by the calendar) gives the as-of counts without expanding tasks × weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between, half_up_ratio
from sitepulse.operators import model, scoring


def _week_step() -> F.Column:
    return F.expr("INTERVAL 7 DAYS")


def _week(c: str) -> F.Column:
    return F.date_trunc("week", F.col(c)).cast("date")


def _blocked_changes(updates: DataFrame) -> DataFrame:
    key = F.struct(*[F.col(c) for c in ["update_date", "update_id", "actual_pct_complete", "planned_pct_complete",
                                         "status_flag", "delay_reason_code", "project_id"]])
    weekly = updates.groupBy("task_id", _week("update_date").alias("week_start")).agg(F.max(key).alias("_r"))
    state = weekly.select("task_id", "week_start", F.col("_r.project_id").alias("project_id"),
                          L.is_label(F.col("_r.status_flag"), "Blocked").cast("long").alias("blocked"))
    w = Window.partitionBy("task_id").orderBy("week_start")
    prev = state.select("*", F.lag("project_id").over(w).alias("_pp"), F.lag("blocked").over(w).alias("_pb"))
    plus = prev.select("project_id", "week_start", F.col("blocked").alias("d_blocked"))
    minus = prev.where(F.col("_pp").isNotNull()).select(
        F.col("_pp").alias("project_id"), "week_start", (-F.col("_pb")).alias("d_blocked"))
    return plus.unionByName(minus).groupBy("project_id", "week_start").agg(F.sum("d_blocked").alias("d_blocked"))


def _open_changes(issues: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Change of each project's number of open issues per week; an issue's last status of a week counts."""
    is_open = L.is_label("new_status", "Open")
    known = status_changes.where(is_open | L.is_label("new_status", "Closed"))
    weekly = known.groupBy("issue_id", _week("change_date").alias("week_start")).agg(
        F.max(F.struct("change_date", "change_id", is_open.cast("long").alias("open")))["open"].alias("open"))
    before = F.lag("open", 1, 0).over(Window.partitionBy("issue_id").orderBy("week_start"))
    return (weekly.withColumn("d_open", F.col("open") - before).join(issues.select("issue_id", "project_id"), "issue_id")
            .groupBy("project_id", "week_start").agg(F.sum("d_open").alias("d_open")))


def _forecasts(end_revisions: DataFrame, first: DataFrame) -> DataFrame:
    """The last forecast made by the end of each week in which there was one, counted from the first report week."""
    newest = F.max(F.struct("revision_date", "revision_id", "revised_end_date")).alias("forecast")
    return (end_revisions.join(first, "project_id")
            .groupBy("project_id", F.greatest(_week("revision_date"), "_lo").alias("week_start")).agg(newest))


def _from_first_week(changes: DataFrame, first: DataFrame, col: str) -> DataFrame:
    """Changes dated before a project's first report week count from that week."""
    j = changes.join(first, "project_id", "inner")
    return j.select("project_id", F.greatest("week_start", "_lo").alias("week_start"), col) \
        .groupBy("project_id", "week_start").agg(F.sum(col).alias(col))


def project_risk_history(projects: DataFrame, tasks: DataFrame, updates: DataFrame, issues: DataFrame,
                         weather: DataFrame, status_changes: DataFrame, end_revisions: DataFrame) -> DataFrame:
    """(project_id, week_start) rows from each project's first report week to the feed's last week.

    A project that never reported has the last week alone.
    """
    blocked = _blocked_changes(updates)
    stops = (weather.where(L.is_label("work_stop_flag", "Y"))
             .groupBy("project_id", _week("date").alias("week_start")).agg(F.count(F.lit(1)).alias("d_stops")))
    opened = _open_changes(issues, status_changes)
    last_week = updates.select(F.max(_week("update_date"))).scalar()
    dims = model.dim_projects(projects).select("project_id", "project_name", "planned_end_date")
    reported = updates.groupBy("project_id").agg(F.min(_week("update_date")).alias("_lo"))
    first = (dims.join(reported, "project_id", "left")
             .select("project_id", F.coalesce(F.col("_lo"), last_week).alias("_lo")))
    totals = tasks.groupBy("project_id").agg(F.count(F.lit(1)).alias("total_tasks"))
    spans = dims.join(first, "project_id", "inner").join(totals, "project_id", "left")
    weeks = spans.select("*", F.explode(F.sequence("_lo", last_week, _week_step())).alias("week_start")).drop("_lo")
    filled = (weeks.join(blocked, ["project_id", "week_start"], "left")
              .join(_from_first_week(stops, first, "d_stops"), ["project_id", "week_start"], "left")
              .join(_from_first_week(opened, first, "d_open"), ["project_id", "week_start"], "left")
              .join(_forecasts(end_revisions, first), ["project_id", "week_start"], "left"))
    cw = Window.partitionBy("project_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    inputs = filled.select(
        "project_id", "project_name", "week_start",
        days_between(F.last("forecast", ignorenulls=True).over(cw)["revised_end_date"], "planned_end_date")
        .alias("actual_delay_days"),
        F.coalesce(F.col("total_tasks"), F.lit(0)).cast("bigint").alias("total_tasks"),
        F.sum(F.coalesce("d_blocked", F.lit(0))).over(cw).cast("bigint").alias("blocked_tasks_count"),
        F.sum(F.coalesce("d_stops", F.lit(0))).over(cw).cast("bigint").alias("work_stop_days"),
        F.sum(F.coalesce("d_open", F.lit(0))).over(cw).cast("bigint").alias("open_issues"))
    scored = scoring.rescore(inputs, scoring.SHIPPED_MODEL)
    return scored.select("project_id", "week_start", "actual_delay_days", "blocked_tasks_count", "total_tasks",
                         "work_stop_days", "open_issues", "risk_score", "risk_category")


def risk_category_changes(history: DataFrame) -> DataFrame:
    """One row per project and period during which its weekly category held (a type-2 history).

    Consecutive weeks with the same category form one period (gaps and islands
    over the project's weeks, which the calendar bounds).
    """
    w = Window.partitionBy("project_id").orderBy("week_start")
    marked = history.select("project_id", "week_start", "risk_category", "risk_score",
                            (F.lag("risk_category").over(w).isNull()
                             | (F.lag("risk_category").over(w) != F.col("risk_category"))).cast("int").alias("_new"))
    numbered = marked.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("project_id", "_period", "risk_category").agg(
        F.min("week_start").alias("valid_from"), F.max("week_start").alias("_last_week"),
        F.count(F.lit(1)).alias("weeks"), F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"))
    pw = Window.partitionBy("project_id").orderBy("_period")
    return periods.select(
        "project_id", F.col("_period").cast("int").alias("period"), "risk_category", "valid_from",
        F.date_add("_last_week", 6).alias("valid_to"), F.col("weeks").cast("bigint").alias("weeks"),
        "min_score", "max_score",
        F.lead("_period").over(pw).isNull().alias("is_current"))


def risk_score_backtest(history: DataFrame, projects: DataFrame, weeks: int = 13) -> DataFrame:
    """Per category given: how often and how far the project's end slipped in the ``weeks`` after.

    Counts every week of a running project that also has a row ``weeks`` later. The
    weekly rows of a project have no gaps, so that row is the one so many places on.
    """
    later = Window.partitionBy("project_id").orderBy("week_start")
    delay = F.coalesce("actual_delay_days", F.lit(0))
    cases = (history.join(projects.select("project_id", "planned_end_date"), "project_id")
             .withColumn("_further", F.lead(delay, weeks).over(later) - delay)
             .where(F.col("_further").isNotNull() & (F.date_add("week_start", 6) < F.date_add("planned_end_date", delay))))
    return cases.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("_further") > 0).alias("_slipped"),
        F.sum("_further").alias("_days")).select(
        "risk_category", "cases", half_up_ratio(100 * F.col("_slipped"), "cases", 2).alias("slipped_pct"),
        half_up_ratio("_days", "cases", 2).alias("avg_further_delay"))
