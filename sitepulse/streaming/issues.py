"""Streams that watch quality and safety issues: bursts on a site, and issues that stop work.

Both keep what they need of all rows for good, so a row counts however late it comes:
a site's bursts are few, and a task has a few hundred reports at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between
from sitepulse.sources import storage
from sitepulse.streaming import streams

#: Days between two issues of one burst, and issues that make one.
BURST_DAYS, BURST_ISSUES = 7, 3
#: Days after an issue in which its task must turn Blocked.
BLOCKING_DAYS = 14


def issue_bursts(issues: DataFrame) -> DataFrame:
    """Longest runs of a project's issues without a gap of more than ``BURST_DAYS`` days."""
    dated = issues.where("reported_date IS NOT NULL").withColumn("_ts", F.to_timestamp("reported_date"))
    # half a day more than the longest gap, so that no issue falls on the very end of a session
    session = F.session_window("_ts", f"{24 * BURST_DAYS + 12} hours").alias("_run")
    runs = dated.groupBy("project_id", session).agg(
        F.min("reported_date").alias("burst_start"), F.max("reported_date").alias("burst_end"), F.count(F.lit(1)).alias("issues"),
        F.count_if(L.is_label("severity", "High")).alias("high_severity"),
        F.count_if(L.is_label("issue_type", "Safety")).alias("safety_issues"))
    return runs.where(F.col("issues") >= BURST_ISSUES).drop("_run")


def issue_burst_stream(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """All bursts so far. Every batch publishes them anew, so that bursts that a late issue merges leave no trace apart."""
    base = out_dir or storage.run_dir(spark, "streams", "issue_bursts")
    found = issue_bursts(streams.read_feed_stream(spark, "issues_ncr_rfi", feeds_dir, max_files))
    table = os.path.join(base, "table")
    query = (found.writeStream.outputMode("complete").foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(table))
             .option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(found.schema).parquet(table)


def _task_events(issues: DataFrame, updates: DataFrame) -> DataFrame:
    """Issues and reports as rows of one shape, by task."""
    issue = F.struct("issue_id", "project_id", "reported_date")
    report = F.struct("update_date", "update_id", L.is_label("status_flag", "Blocked").alias("blocked"))
    return (issues.where("task_id IS NOT NULL AND reported_date IS NOT NULL").select("task_id", issue.alias("issue"))
            .unionByName(updates.select("task_id", report.alias("report")), allowMissingColumns=True))


def blocking_issues(events: DataFrame) -> DataFrame:
    """Per issue: the day within ``BLOCKING_DAYS`` on which its task turned Blocked, or NULL if it did not or was before."""
    tasks = events.groupBy("task_id").agg(F.collect_set("issue").alias("issues"), F.collect_set("report").alias("reports"))
    day, reports = F.col("issue.reported_date"), F.col("reports")
    before = F.array_max(F.filter(reports, lambda r: r["update_date"] < day))
    within = F.filter(reports, lambda r: r["blocked"] & r["update_date"].between(day, F.date_add(day, BLOCKING_DAYS)))
    free = ~F.coalesce(before["blocked"], F.lit(False))
    return tasks.select("task_id", "reports", F.explode("issues").alias("issue")).select(
        "issue.issue_id", "task_id", "issue.project_id", "issue.reported_date",
        F.when(free, F.array_min(F.transform(within, lambda r: r["update_date"]))).alias("blocked_on"))


def issue_blocking_stream(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Issues that stopped their task, from both feeds as they arrive.

    The stream's state is each task's issues and distinct reports. A batch logs anew all
    issues of the tasks it touched, so a late report can also clear an issue.
    """
    base = out_dir or storage.run_dir(spark, "streams", "issue_blocking")
    issues, updates = (streams.read_feed_stream(spark, name, feeds_dir, max_files) for name in ("issues_ncr_rfi", "task_progress_updates"))
    table = os.path.join(base, "table")
    streams.run_to_log(blocking_issues(_task_events(issues, updates)), table, os.path.join(base, "checkpoint"), ["issue_id"])
    return streams.read_log(spark, table, ["issue_id"]).where("blocked_on IS NOT NULL") \
        .withColumn("days_to_block", days_between("blocked_on", "reported_date"))
