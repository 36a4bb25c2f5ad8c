"""How long issues take to close, with those still open counted for as long as they were watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between


def issue_spans(changes: DataFrame) -> DataFrame:
    """Per issue that was ever opened: days from its first opening, whether it closed and whether it reopened.

    An issue closes with the first closing after its last opening. One that is still
    open counts up to the last change in the whole log.
    """
    key = F.struct("change_date", "change_id")
    is_open, is_closed = (L.is_label("new_status", s) for s in ("Open", "Closed"))
    known = changes.where(is_open | is_closed).withColumn(
        "_last_open", F.max(F.when(is_open, key)).over(Window.partitionBy("issue_id")))
    ends = known.groupBy("issue_id").agg(
        F.min(F.when(is_open, F.col("change_date"))).alias("_start"),
        F.min(F.when(is_closed & (key > F.col("_last_open")), F.col("change_date"))).alias("_end"),
        F.coalesce(F.min(F.when(is_closed, key)) < F.max("_last_open"), F.lit(False)).alias("reopened"))
    watched = changes.select(F.max("change_date")).scalar()
    return ends.where(F.col("_start").isNotNull()).select(
        "issue_id", days_between(F.coalesce("_end", watched), "_start").alias("days"),
        F.col("_end").isNotNull().alias("closed"), "reopened")


def issue_closing_times(issues: DataFrame, changes: DataFrame) -> DataFrame:
    """Per issue type and severity: issues, how many closed and reopened, and the median days to close.

    The median is the product-limit estimate: the first closing time by which at most
    half of the issues would still be open, given how many were being watched each day.
    Issues are reduced to one row per day count before the running product.
    """
    group = ["issue_type", "severity"]
    kinds = issues.select("issue_id", L.canonical("issue_type", L.ISSUE_TYPES).alias("issue_type"),
                          L.canonical("severity", L.SEVERITIES).alias("severity"))
    daily = kinds.join(issue_spans(changes), "issue_id").groupBy(*group, "days").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("closed").alias("_closed"), F.count_if("reopened").alias("_reopened"))
    by_day = Window.partitionBy(*group).orderBy("days")
    left = F.sum("_n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = F.when(F.col("_closed") < F.col("_left"), F.log(1 - F.col("_closed") / F.col("_left"))) \
        .otherwise(F.lit(float("-inf")))
    open_still = F.exp(F.sum(stay).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (daily.withColumn("_left", left).withColumn("_open", open_still).groupBy(*group).agg(
        F.sum("_n").alias("issues"), F.sum("_closed").alias("closed_issues"), F.sum("_reopened").alias("reopened_issues"),
        F.min(F.when((F.col("_closed") > 0) & (F.col("_open") <= 0.5 + 1e-9), F.col("days"))).alias("median_days")))


def issue_stop_days(issues: DataFrame, changes: DataFrame, weather: DataFrame) -> DataFrame:
    """Per issue that was ever open: the days it was, and on how many of them weather stopped work on its site.

    The last status of a day holds from that day until the next change, or the last
    change in the log. Open spells meet the site's stop days by month: one row per issue
    and month, with that month's stop days as an array, so long spells on a site with
    many stops do not multiply.
    """
    is_open = L.is_label("new_status", "Open")
    daily = changes.where(is_open | L.is_label("new_status", "Closed")).groupBy("issue_id", "change_date").agg(
        F.max(F.struct("change_id", is_open.alias("open")))["open"].alias("open"))
    watched = F.date_add(changes.select(F.max("change_date")).scalar(), 1)
    until = F.coalesce(F.lead("change_date").over(Window.partitionBy("issue_id").orderBy("change_date")), watched)
    spells = daily.withColumn("last", F.date_sub(until, 1)).where("open").select("issue_id", F.col("change_date").alias("first"), "last") \
        .join(issues.select("issue_id", "project_id"), "issue_id")
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))
    stops = weather.where(L.is_label("work_stop_flag", "Y")).groupBy("project_id", F.trunc("date", "month").alias("month")) \
        .agg(F.collect_set("date").alias("stops"))
    inside = F.size(F.filter("stops", lambda day: day.between(F.col("first"), F.col("last"))))
    start, end = F.greatest("first", "month"), F.least("last", F.last_day("month"))
    return (spells.select("*", months.alias("month")).join(stops, ["project_id", "month"], "left")
            .groupBy("issue_id", "project_id").agg(
                F.sum(days_between(end, start) + 1).alias("open_days"),
                F.sum(F.when(F.col("stops").isNotNull(), inside).otherwise(0)).alias("stop_days")))
