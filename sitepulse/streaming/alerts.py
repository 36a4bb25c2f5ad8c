"""Alerts on the day a project's risk score becomes high, corrected as late rows arrive.

Four feeds are read as one stream of dated facts: the last report of a task's day, the
last status of an issue's day, days on which weather stopped work, and revised end
dates. Facts are logged as they come, and the last word of a day is found when the log
is read, so order, repeats and restarts don't matter and no task keeps the history in
memory between batches. A score only moves on days with facts, so alerts are found
by comparing each such day with the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.numeric import days_between
from sitepulse.operators import scoring
from sitepulse.sources import storage
from sitepulse.sources.feeds import read_feed
from sitepulse.streaming import streams

HIGH = 60
_ALERT = "project_id bigint, alert_date date, risk_score decimal(10,2), previous_score decimal(10,2), main_factor string"
_INPUTS = ["blocked_tasks_count", "work_stop_days", "open_issues"]


def dated_facts(updates: DataFrame, weather: DataFrame, status_changes: DataFrame, end_revisions: DataFrame) -> DataFrame:
    """(kind, of, day, fact): what was said on a day about a task, issue, weather reading or project end."""
    def facts(kind: str, df: DataFrame, of: str, day: str, number: str, project: F.Column, on: F.Column, end: F.Column) -> DataFrame:
        fact = F.struct(F.col(number).alias("number"), project.cast("long").alias("project_id"), on.alias("on"), end.alias("end"))
        return df.select(F.lit(kind).alias("kind"), F.col(of).alias("of"), F.col(day).alias("day"), fact.alias("fact"))

    none, no_date = F.lit(None), F.lit(None).cast("date")
    is_open = L.is_label("new_status", "Open")
    return (facts("task", updates, "task_id", "update_date", "update_id", F.col("project_id"), L.is_label("status_flag", "Blocked"), no_date)
            .unionByName(facts("stop", weather.where(L.is_label("work_stop_flag", "Y")), "weather_id", "date", "weather_id",
                               F.col("project_id"), F.lit(True), no_date))
            .unionByName(facts("issue", status_changes.where(is_open | L.is_label("new_status", "Closed")), "issue_id", "change_date",
                               "change_id", none, is_open, no_date))
            .unionByName(facts("end", end_revisions, "project_id", "revision_date", "revision_id", F.col("project_id"), F.lit(True),
                               F.col("revised_end_date"))))


def last_words(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last word of each day, whichever batch brought it. What is said of one thing stays together."""
    return log.repartition("kind", "of").groupBy(*keys).agg(F.max("fact").alias("fact"), F.max("_batch").alias("_batch"))


def high_risk_alerts(facts: DataFrame, projects: DataFrame, tasks: DataFrame, issues: DataFrame) -> DataFrame:
    """The days on which each project's score rose to ``HIGH`` or more, and the factor that rose most."""
    known = facts.join(issues.select(F.lit("issue").alias("kind"), F.col("issue_id").alias("of"), F.col("project_id").alias("issue_project")),
                       ["kind", "of"], "left") \
        .select("kind", "of", "day", "fact.on", "fact.end", F.coalesce("fact.project_id", "issue_project").alias("project_id"))
    # a task or issue counts where its last word puts it, and no longer where the one before did
    before = Window.partitionBy("kind", "of").orderBy("day")
    moves = known.where("kind IN ('task', 'issue')").select("*", F.lag(F.struct("project_id", "on")).over(before).alias("was"))
    change = F.inline(F.array(F.struct("project_id", F.col("on").cast("long").alias("change")),
                              F.struct(F.col("was.project_id").alias("project_id"), (-F.col("was.on").cast("long")).alias("change"))))
    changes = moves.select("kind", "day", change).unionByName(
        known.where("kind = 'stop'").select("kind", "day", "project_id", F.lit(1).cast("long").alias("change")))
    daily = changes.groupBy("project_id", "day").agg(*(
        F.sum(F.when(F.col("kind") == kind, F.col("change"))).alias(name) for kind, name in zip(("task", "stop", "issue"), _INPUTS)))
    ends = known.where("kind = 'end'").select("project_id", "day", F.struct("end").alias("forecast"))

    totals = tasks.groupBy("project_id").agg(F.count(F.lit(1)).alias("total_tasks"))
    reference = projects.select("project_id", "planned_end_date").join(totals, "project_id", "left")
    start = reference.select("project_id", F.lit("0001-01-01").cast("date").alias("day"))  # before anything was known
    so_far = Window.partitionBy("project_id").orderBy("day")
    days = daily.join(ends, ["project_id", "day"], "full").unionByName(start, allowMissingColumns=True).join(reference, "project_id")
    inputs = days.select(
        "project_id", "day", F.coalesce("total_tasks", F.lit(0)).alias("total_tasks"),
        days_between(F.last("forecast", ignorenulls=True).over(so_far)["end"], "planned_end_date").alias("actual_delay_days"),
        *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in _INPUTS))
    parts = F.array(*(F.struct(F.lit(f.name).alias("name"), scoring.contribution(f, scoring.factor_points(f)).alias("part"))
                      for f in scoring.SHIPPED_MODEL.factors))
    scored = scoring.rescore(inputs, scoring.SHIPPED_MODEL).select("project_id", "day", "risk_score", parts.alias("parts"))
    pairs = scored.select("*", F.lag("risk_score").over(so_far).alias("previous_score"), F.lag("parts").over(so_far).alias("earlier"))
    rises = F.zip_with("parts", "earlier", lambda now, then: now["part"] - then["part"])
    return pairs.where((F.col("risk_score") >= HIGH) & (F.col("previous_score") < HIGH)).select(
        "project_id", F.col("day").alias("alert_date"), "risk_score", "previous_score",
        F.get("parts", (F.array_position(rises, F.array_max(rises)) - 1).cast("int"))["name"].alias("main_factor"))


def high_risk_alert_stream(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """All alerts that hold once everything available is read.

    While the stream runs, ``notices`` logs per batch which alerts were raised and which
    a late row withdrew. A batch that runs again after a stop rewrites its own notices.
    """
    base = out_dir or storage.run_dir(spark, "streams", "high_risk_alerts")
    table, notices = os.path.join(base, "facts"), os.path.join(base, "notices")
    keys = ["kind", "of", "day"]
    reference = [read_feed(spark, name, feeds_dir) for name in ("projects", "tasks", "issues_ncr_rfi")]

    def holding(before: int | None = None) -> DataFrame:
        """The alerts that notices so far leave standing."""
        if not storage.exists(spark, notices):
            return spark.createDataFrame([], _ALERT)
        log = spark.read.schema(f"{_ALERT}, raised boolean, batch long").parquet(notices)
        log = log.where(F.col("batch") < before) if before is not None else log
        last = log.groupBy("project_id", "alert_date").agg(F.max(F.struct("batch", "raised", *log.columns[2:5])).alias("last"))
        return last.where("last.raised").select("project_id", "alert_date", *(f"last.{c}" for c in log.columns[2:5]))

    def notify(_: DataFrame, number: int) -> None:
        now = storage.materialize(high_risk_alerts(streams.read_log(spark, table, keys, last_words), *reference), "alerts")
        then = storage.materialize(holding(number), "alerts")
        gone = then.join(now, ["project_id", "alert_date"], "left_anti").withColumn("raised", F.lit(False))
        now.exceptAll(then).withColumn("raised", F.lit(True)).unionByName(gone) \
            .write.mode("overwrite").parquet(os.path.join(notices, f"batch={number}"))

    feeds = (streams.read_feed_stream(spark, name, feeds_dir, max_files)
             for name in ("task_progress_updates", "weather_log", "issue_status_history", "project_end_history"))
    streams.run_to_log(dated_facts(*feeds), table, os.path.join(base, "checkpoint"), keys, on_batch=notify, current=last_words)
    return holding()
