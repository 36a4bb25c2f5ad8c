"""Reports that a contract is settled by: weather extensions and earned value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between

#: Which of two reports with one date and id is the later one.
TIES = ["actual_pct_complete", "planned_pct_complete", "status_flag", "delay_reason_code", "project_id"]


def _month(c: F.Column | str) -> F.Column:
    return F.trunc(c, "month")


def weather_extension_claims(tasks: DataFrame, updates: DataFrame, weather: DataFrame) -> DataFrame:
    """Per critical task: days on which weather stopped the site while it was under way, and those it can claim.

    A day can't be claimed if the task was Blocked for another reason by then. Stop days
    meet tasks by project and month, so a large project is spread over its months. They
    then take the place of a report without news in the task's own sequence, where each
    sees the report before it.
    """
    critical = tasks.where(L.is_label("critical_flag", "Y")).select("task_id", "project_id")
    reports = updates.join(critical.select("task_id"), "task_id", "left_semi").select(
        "task_id", "update_date", "update_id", F.struct(*TIES).alias("ties"), "actual_start_date", L.is_label("status_flag", "Completed").alias("completed"),
        (L.is_label("status_flag", "Blocked") & ~L.is_label("delay_reason_code", "Weather Impact")).alias("held"))
    spans = reports.groupBy("task_id").agg(
        F.min("actual_start_date").alias("began"),
        F.coalesce(F.date_sub(F.min(F.when(F.col("completed"), F.col("update_date"))), 1), F.max("update_date")).alias("ended"))
    months = F.explode(F.sequence(_month("began"), _month("ended"), F.expr("INTERVAL 1 MONTH")))
    under_way = critical.join(spans, "task_id").where("began <= ended").select("*", months.alias("month"))
    stops = weather.where(L.is_label("work_stop_flag", "Y")).select("project_id", "date", _month("date").alias("month")).distinct()
    days = under_way.join(stops, ["project_id", "month"]).where("date BETWEEN began AND ended") \
        .select("task_id", "project_id", "date")
    news = reports.select("task_id", F.col("update_date").alias("date"), "update_id", "ties", "held", F.lit(None).cast("long").alias("project_id"))
    asked = days.select("task_id", "date", "project_id")
    so_far = Window.partitionBy("task_id").orderBy("date", F.col("update_id").asc_nulls_last(), "ties") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = news.unionByName(asked, allowMissingColumns=True).withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where("project_id IS NOT NULL")
    counted = seen.groupBy("task_id", "project_id").agg(F.count(F.lit(1)).alias("stop_days"), F.count_if("held").alias("blocked_days"))
    return counted.withColumn("claimable_days", F.col("stop_days") - F.col("blocked_days"))


def earned_value_report(projects: DataFrame, tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per project and month: the money its plan promised by the month's end, and what its finished work is worth.

    Planned progress of a task rises in a straight line. A project's sum of such lines is
    known from its slope and offset, which change only where a task starts or ends, so
    months add up changes instead of visiting every task. Earned value likewise adds up
    the changes between the last reports of a task's months.
    """
    today = updates.select(F.max("update_date")).scalar()
    weighed = tasks.select("task_id", "project_id", "planned_start_date", "planned_end_date",
                           F.coalesce("task_weight_pct", F.lit(0)).cast("double").alias("weight"))
    total = weighed.groupBy("project_id").agg(F.sum("weight").alias("total"))
    first = projects.select("project_id", _month("start_date").alias("first"))

    # planned share at day M = slope * M - offset + done
    day = days_between("planned_start_date", F.lit("2000-01-01").cast("date"))
    length = days_between("planned_end_date", "planned_start_date")
    slope = F.when(length > 0, F.col("weight") / length).otherwise(0.0)

    def change(date: F.Column | str, sign: int, done: F.Column) -> F.Column:
        return F.struct(F.col(date).alias("date"), (sign * slope).alias("slope"), (sign * slope * day).alias("offset"), done.alias("done"))

    turns = F.array(change("planned_start_date", 1, F.when(length > 0, 0.0).otherwise(F.col("weight"))),
                    change("planned_end_date", -1, F.when(length > 0, F.col("weight")).otherwise(0.0)))
    plan = weighed.select("project_id", F.inline(turns)).where(F.col("date") <= today).select("project_id", "date", "slope", "offset", "done")

    by_month = updates.groupBy("task_id", _month("update_date").alias("date")).agg(
        F.max(F.struct("update_date", "update_id", "actual_pct_complete"))["actual_pct_complete"].cast("double").alias("pct"))
    pct = F.coalesce("pct", F.lit(0.0))
    moves = by_month.select("task_id", "date", (pct - F.lag(pct, 1, 0.0).over(Window.partitionBy("task_id").orderBy("date"))).alias("move"))
    earned = moves.join(weighed, "task_id").select("project_id", "date", (F.col("weight") * F.col("move") / 100).alias("earned"))

    sums = plan.unionByName(earned, allowMissingColumns=True).join(first, "project_id") \
        .groupBy("project_id", F.greatest(_month("date"), "first").alias("month")) \
        .agg(*(F.sum(c).alias(c) for c in ("slope", "offset", "done", "earned")))
    months = F.explode(F.sequence("first", _month(today), F.expr("INTERVAL 1 MONTH")))
    rows = first.where(F.col("first") <= today).select("project_id", months.alias("month")).join(sums, ["project_id", "month"], "left")
    so_far = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slope, offset, done, worth = (F.coalesce(F.sum(c).over(so_far), F.lit(0.0)) for c in ("slope", "offset", "done", "earned"))
    at = days_between(F.least(F.last_day("month"), today), F.lit("2000-01-01").cast("date"))
    share = F.greatest(slope * at - offset + done, F.lit(0.0))
    money = projects.select("project_id", F.col("project_value_cr").cast("double").alias("value")).join(total, "project_id", "left")
    unit = F.when(F.col("total") != 0, F.col("value") / F.col("total"))
    return (rows.select("project_id", "month", F.when(share > 1e-9, share).otherwise(0.0).alias("share"), worth.alias("worth"))
            .join(money, "project_id")
            .select("project_id", "month", (unit * F.col("share")).alias("planned_value_cr"), (unit * F.col("worth")).alias("earned_value_cr"))
            .withColumn("schedule_index", F.when(F.col("planned_value_cr") != 0, F.col("earned_value_cr") / F.col("planned_value_cr"))))
