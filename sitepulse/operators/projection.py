"""Projecting risk scores ahead, from what was known each week.

For every week of the history a linear model of its own is fitted to all earlier weeks
whose outcome was known by then. Sums of products per week are enough for that: they
add up from week to week, so the history is read once however many models there are,
and only a few numbers per calendar week are solved for.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.numeric import days_between
from sitepulse.operators import scoring
from sitepulse.sources import storage

HORIZONS = (30, 60, 90)
#: A model needs as many earlier cases; before that, scores are taken to stay as they are.
CASES = 200
#: Facts that a model learns from.
FACTS = 13


def _facts(history: DataFrame, projects: DataFrame) -> DataFrame:
    """The history with what a model learns from: a project's state, its recent moves and its place in its schedule."""
    by_week = Window.partitionBy("project_id").orderBy("week_start")
    score, delay = F.col("risk_score").cast("double"), F.coalesce("actual_delay_days", F.lit(0))
    blocked = F.coalesce(F.try_divide("blocked_tasks_count", "total_tasks"), F.lit(0.0))
    sunday = F.date_add("week_start", 6)

    def since(value: F.Column, weeks: int) -> F.Column:
        return value - F.coalesce(F.lag(value, weeks).over(by_week), value)

    def share(value: F.Column, most: int) -> F.Column:
        return F.coalesce(F.least(F.greatest(value, F.lit(-most)), F.lit(most)) / most, F.lit(0.0))

    known = history.join(projects.select("project_id", "start_date", "planned_end_date"), "project_id") \
        .withColumn("left", days_between("planned_end_date", sunday) + delay)
    facts = [F.lit(1.0), score / 100, score * score / 10_000, since(score, 13) / 100, since(score, 4) / 100, blocked, since(blocked, 4),
             share(delay, 200), (delay <= 0).cast("double"), share(F.col("work_stop_days"), 60), share(F.col("open_issues"), 60),
             share(F.col("left"), 700), share(days_between(sunday, "start_date"), 1000)]
    return known.select("project_id", "week_start", score.alias("score"), F.array(*facts).alias("facts"), (F.col("left") > 0).alias("running"))


def _weeks_ahead(horizon: int) -> int:
    """Weeks from a week to the one that holds the day ``horizon`` days after its Sunday."""
    return (6 + horizon) // 7


def _models(facts: DataFrame) -> DataFrame:
    """(horizon_days, week_start, model): how much each fact moves the score, by all cases known in that week.

    A case is a week of a running project with its score ``horizon_days`` later; it is
    known from that later week on. Projects whose id ends in 0 are kept out, for testing.
    """
    by_week = Window.partitionBy("project_id").orderBy("week_start")
    cases = F.array(*(F.struct(F.lit(h).alias("horizon_days"), F.lit(7 * _weeks_ahead(h)).alias("days"),
                               (F.lead("score", _weeks_ahead(h)).over(by_week) - F.col("score")).alias("move")) for h in HORIZONS))
    seen = (facts.select("project_id", "week_start", "running", "facts", cases.alias("cases"))
            .where(F.col("running") & (F.col("project_id") % 10 != 0)).select("week_start", "facts", F.inline("cases"))
            .where("move IS NOT NULL"))
    row = F.concat("facts", F.array("move"))
    sums = seen.groupBy("horizon_days", F.expr("date_add(week_start, days)").alias("week_start")).agg(
        F.array(*(F.sum(row[i] * row[j]) for i in range(FACTS + 1) for j in range(FACTS + 1))).alias("sums"))
    known = {(r.horizon_days, r.week_start): np.reshape(r.sums, (FACTS + 1, FACTS + 1)) for r in sums.collect()}  # one row a week
    last, models = facts.agg(F.max("week_start")).first()[0], []
    for horizon in HORIZONS:
        total, week = np.zeros((FACTS + 1, FACTS + 1)), min((w for h, w in known if h == horizon), default=None)
        while week and week <= last:
            total = total + known.get((horizon, week), 0)
            if total[0, 0] >= CASES:  # the first fact is 1, so this counts them
                models.append((horizon, week, np.linalg.solve(total[:-1, :-1] + np.eye(FACTS), total[:-1, -1]).tolist()))
            week += timedelta(7)
    return facts.sparkSession.createDataFrame(models, "horizon_days int, week_start date, model array<double>")


def project_risk_projection(history: DataFrame, projects: DataFrame) -> DataFrame:
    """Each running project's expected score and category 30, 60 and 90 days after every week of its ``history``.

    A project runs until its end as forecast that week. Rows dated later than the week
    play no part, neither in its facts nor in the model.
    """
    facts = storage.materialize(_facts(history, projects), "projection")
    ahead = F.inline(F.array(*(F.struct(F.lit(h).alias("horizon_days"), F.lit(7 * _weeks_ahead(h)).alias("days")) for h in HORIZONS)))
    move = F.aggregate(F.zip_with("facts", "model", lambda fact, effect: fact * effect), F.lit(0.0), lambda total, part: total + part)
    score = F.least(F.greatest(F.col("score") + F.coalesce(move, F.lit(0.0)), F.lit(7.0)), F.lit(100.0)).cast("decimal(10,2)")
    return (facts.where("running").select("project_id", "week_start", "score", "facts", ahead)
            .join(_models(facts), ["horizon_days", "week_start"], "left")
            .select("project_id", "week_start", "horizon_days", F.expr("date_add(week_start, days)").alias("target_week"),
                    score.alias("projected_score"))
            .withColumn("projected_category", scoring.category_column(scoring.SHIPPED_MODEL, F.col("projected_score"))))
