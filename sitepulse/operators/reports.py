"""Portfolio reports over the scored project table.

``scored`` is one row per project carrying the cleaned project columns, the
score inputs and ``risk_score`` / ``risk_category``. It holds one row per
project, so every report here is a small partial aggregation; none touches the
progress feed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.grouping import modal_spelling, text_key
from sitepulse.functions.numeric import half_up_mean, half_up_ratio, to_units
from sitepulse.operators import model


def _mean1(units: str, n: str, in_scale: int) -> F.Column:
    return half_up_mean(units, n, in_scale, 1)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "inner").select(left["*"], *[right[c] for c in right.columns if c not in keys])


def project_risk_summary(scored: DataFrame) -> DataFrame:
    """Each project's identity, score, category, delay and a three-level indicator.

    The indicator has its own cuts (> 60, > 30) unlike the category (≥ 60, ≥ 35).
    """
    s = F.col("risk_score")
    return scored.select(
        "project_id", "project_name", "contractor_name", "current_project_status", "risk_score",
        "risk_category", "actual_delay_days",
        F.when(s > 60, "🔴 HIGH RISK").when(s > 30, "🟡 MEDIUM RISK").otherwise("🟢 LOW RISK")
         .alias("risk_indicator"),
    ).orderBy(F.col("risk_score").desc(), "project_id")


def _grouped_names(scored: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    keyed = scored.withColumn("_key", text_key(name))
    names = modal_spelling(keyed, ["_key"], name, name)
    return keyed, names


def contractor_performance(scored: DataFrame) -> DataFrame:
    """Per contractor: projects, mean delay, mean score and projects reported Delayed."""
    keyed, names = _grouped_names(scored, "contractor_name")
    agg = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.sum("actual_delay_days").cast("long").alias("_delay_sum"),
        F.count("actual_delay_days").alias("_delay_n"),
        F.sum(to_units("risk_score", 2)).alias("_score_units"),
        F.count("risk_score").alias("_score_n"),
        F.count_if(L.is_label("current_project_status", "Delayed")).alias("delayed_projects"),
    )
    out = _null_safe_join(agg, names, ["_key"])
    return out.select(
        "contractor_name", "total_projects",
        _mean1("_delay_sum", "_delay_n", 0).cast("decimal(10,1)").alias("avg_delay_days"),
        _mean1("_score_units", "_score_n", 2).cast("decimal(10,1)").alias("avg_risk_score"),
        "delayed_projects",
    ).orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("contractor_name").asc_nulls_last())


def consultant_performance(scored: DataFrame) -> DataFrame:
    """Per consultant: projects, mean delay, mean score and High Risk projects."""
    keyed, names = _grouped_names(scored, "consultant_name")
    agg = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.sum("actual_delay_days").cast("long").alias("_delay_sum"),
        F.count("actual_delay_days").alias("_delay_n"),
        F.sum(to_units("risk_score", 2)).alias("_score_units"),
        F.count("risk_score").alias("_score_n"),
        F.count_if(F.col("risk_category") == "High Risk").alias("high_risk_projects"),
    )
    out = _null_safe_join(agg, names, ["_key"])
    return out.select(
        "consultant_name", "total_projects",
        _mean1("_delay_sum", "_delay_n", 0).cast("decimal(10,1)").alias("avg_delay_days"),
        _mean1("_score_units", "_score_n", 2).cast("decimal(10,1)").alias("avg_risk_score"),
        "high_risk_projects",
    ).orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("consultant_name").asc_nulls_last())


def _location_keyed(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_skey", text_key("state")).withColumn("_ckey", text_key("city"))


def location_risk(scored: DataFrame) -> DataFrame:
    """Per state and city: projects, mean score, mean delay and High Risk projects."""
    keyed = _location_keyed(scored)
    states = modal_spelling(keyed, ["_skey", "_ckey"], "state", "state")
    cities = modal_spelling(keyed, ["_skey", "_ckey"], "city", "city")
    agg = keyed.groupBy("_skey", "_ckey").agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.sum(to_units("risk_score", 2)).alias("_score_units"),
        F.count("risk_score").alias("_score_n"),
        F.sum("actual_delay_days").cast("long").alias("_delay_sum"),
        F.count("actual_delay_days").alias("_delay_n"),
        F.count_if(F.col("risk_category") == "High Risk").alias("high_risk_projects"),
    )
    out = _null_safe_join(_null_safe_join(agg, states, ["_skey", "_ckey"]), cities, ["_skey", "_ckey"])
    return out.select(
        "state", "city", "total_projects",
        _mean1("_score_units", "_score_n", 2).cast("decimal(10,1)").alias("avg_risk_score"),
        _mean1("_delay_sum", "_delay_n", 0).cast("decimal(10,1)").alias("avg_delay_days"),
        "high_risk_projects",
    ).orderBy(F.col("avg_risk_score").desc_nulls_last(), F.col("state").asc_nulls_last(),
              F.col("city").asc_nulls_last())


def location_risk_rollup(scored: DataFrame) -> DataFrame:
    """Location risk at city, state and portfolio level in one result.

    A rollup over (state, city): one pass with partial aggregation per level,
    instead of three separate scans.
    """
    keyed = _location_keyed(scored)
    agg = keyed.rollup("_skey", "_ckey").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total_projects"),
        F.count_if(F.col("risk_category") == "High Risk").alias("high_risk_projects"),
        F.sum(to_units("risk_score", 2)).alias("_score_units"),
        F.count("risk_score").alias("_score_n"),
        F.sum("project_value_cr").alias("_value"),
    )
    city_states = modal_spelling(keyed, ["_skey", "_ckey"], "state", "_cstate")
    cities = modal_spelling(keyed, ["_skey", "_ckey"], "city", "_city")
    states = modal_spelling(keyed, ["_skey"], "state", "_state")
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("total")
    with_level = agg.withColumn("level", level)
    city_rows = _null_safe_join(_null_safe_join(with_level.where("_gid = 0"), city_states, ["_skey", "_ckey"]),
                                cities, ["_skey", "_ckey"]) \
        .select("*", F.col("_cstate").alias("state"), F.col("_city").alias("city"))
    state_rows = _null_safe_join(with_level.where("_gid = 1"), states, ["_skey"]) \
        .select("*", F.col("_state").alias("state"), F.lit(None).cast("string").alias("city"))
    total_rows = with_level.where("_gid = 3").select(
        "*", F.lit(None).cast("string").alias("state"), F.lit(None).cast("string").alias("city"))
    cols = [
        "level", "state", "city", "total_projects", "high_risk_projects",
        _mean1("_score_units", "_score_n", 2).cast("decimal(10,1)").alias("avg_risk_score"),
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(20,2)").alias("total_value_cr"),
    ]
    return city_rows.select(*cols).unionByName(state_rows.select(*cols)).unionByName(total_rows.select(*cols))


def risk_overview(scored: DataFrame) -> DataFrame:
    """One row: project count, unrounded mean score, lowest and highest score."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.avg(F.col("risk_score").cast("double")).alias("average_risk_score"),
        F.min("risk_score").alias("lowest_risk"),
        F.max("risk_score").alias("highest_risk"),
    )


def risk_category_counts(scored: DataFrame) -> DataFrame:
    """Projects per non-empty risk category."""
    return scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("project_count"))


def top_risky_projects(scored: DataFrame, n: int = 10) -> DataFrame:
    """The n highest scores, ties by project_id; a top-k, not a full sort."""
    top = scored.orderBy(F.col("risk_score").desc(), "project_id").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("risk_score").desc(), "project_id")))
    return ranked.select("rank", "project_id", "project_name", "risk_score", "risk_category",
                         "actual_delay_days", "current_project_status")


def risk_spread(scored: DataFrame) -> DataFrame:
    """The four score inputs beside score and category, score descending."""
    return scored.select(
        "project_id", "project_name", "actual_delay_days",
        half_up_ratio(F.col("blocked_tasks_count") * 100, F.col("total_tasks"), 1, 10).alias("blocked_pct"),
        "work_stop_days", "open_issues", "risk_score", "risk_category",
    ).orderBy(F.col("risk_score").desc(), "project_id")


def risk_category_stats(scored: DataFrame) -> DataFrame:
    """Per category: count and minimum, mean and maximum score."""
    agg = scored.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.min("risk_score").alias("min_risk"),
        F.sum(to_units("risk_score", 2)).alias("_u"), F.count("risk_score").alias("_n"),
        F.max("risk_score").alias("max_risk"),
    )
    return agg.select("risk_category", "project_count", "min_risk",
                      _mean1("_u", "_n", 2).cast("decimal(10,1)").alias("avg_risk"), "max_risk") \
        .orderBy(F.col("avg_risk").desc(), "risk_category")


def risk_score_range(scored: DataFrame) -> DataFrame:
    """One row: lowest, mean, highest score and their range."""
    agg = scored.agg(F.min("risk_score").alias("lowest_risk"),
                     F.sum(to_units("risk_score", 2)).alias("_u"), F.count("risk_score").alias("_n"),
                     F.max("risk_score").alias("highest_risk"))
    return agg.select("lowest_risk", _mean1("_u", "_n", 2).cast("decimal(10,1)").alias("average_risk"),
                      "highest_risk",
                      (F.col("highest_risk") - F.col("lowest_risk")).cast("decimal(10,2)").alias("score_range"))


def executive_kpis(scored: DataFrame) -> DataFrame:
    """One row: projects, value, mean score and delay, projects per category, value at High Risk."""
    high = F.col("risk_category") == "High Risk"
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_projects"),
        F.sum("project_value_cr").alias("_value"),
        F.sum(to_units("risk_score", 2)).alias("_su"), F.count("risk_score").alias("_sn"),
        F.sum("actual_delay_days").cast("long").alias("_du"), F.count("actual_delay_days").alias("_dn"),
        F.count_if(high).alias("high_risk_projects"),
        F.count_if(F.col("risk_category") == "Medium Risk").alias("medium_risk_projects"),
        F.count_if(F.col("risk_category") == "Low Risk").alias("low_risk_projects"),
        F.sum(F.when(high, F.col("project_value_cr"))).alias("_hv"),
    )
    return agg.select(
        "total_projects",
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(20,2)").alias("total_value_cr"),
        half_up_mean("_su", "_sn", 2, 2).alias("avg_risk_score"),
        half_up_mean("_du", "_dn", 0, 2).alias("avg_delay_days"),
        "high_risk_projects", "medium_risk_projects", "low_risk_projects",
        F.coalesce(F.col("_hv"), F.lit(0)).cast("decimal(20,2)").alias("high_risk_value_cr"),
    )


def risk_delay_correlation(scored: DataFrame) -> DataFrame:
    """Pearson correlation of score and delay days; NULL when n < 2 or either is constant."""
    x, y = F.col("risk_score").cast("double"), F.col("actual_delay_days").cast("double")
    both = scored.where(F.col("risk_score").isNotNull() & F.col("actual_delay_days").isNotNull())
    agg = both.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_cov"),
                   F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("n", F.when(ok, F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("correlation"))


def early_warning(scored: DataFrame, critical: DataFrame) -> DataFrame:
    """High Risk projects still reported On Track, with their Critical Risk critical-path tasks."""
    flagged = scored.where((F.col("risk_category") == "High Risk") & L.is_label("current_project_status", "On Track"))
    counts = critical.where(F.col("risk_level") == "Critical Risk").groupBy("project_id") \
        .agg(F.count(F.lit(1)).alias("critical_risk_tasks"))
    return flagged.join(counts, "project_id", "left").select(
        "project_id", "project_name", "risk_score", "actual_delay_days",
        F.coalesce(F.col("critical_risk_tasks"), F.lit(0)).cast("bigint").alias("critical_risk_tasks"))


def project_type_benchmark(projects: DataFrame) -> DataFrame:
    """Per project type and client type: projects, share late, mean delay %, median delay."""
    dims = model.dim_projects(projects)
    late_known = F.col("revised_end_date").isNotNull() & F.col("planned_end_date").isNotNull()
    agg = dims.groupBy("project_type", "client_type").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(late_known & (F.col("revised_end_date") > F.col("planned_end_date"))).alias("_late"),
        F.count_if(late_known).alias("_known"),
        F.sum(to_units("delay_percentage", 2)).alias("_pu"), F.count("delay_percentage").alias("_pn"),
        F.median(F.col("actual_delay_days").cast("double")).alias("median_delay_days"),
    )
    return agg.select(
        "project_type", "client_type", "projects",
        half_up_ratio(F.col("_late") * 100, F.col("_known"), 2).alias("late_share_pct"),
        half_up_mean("_pu", "_pn", 2, 2).alias("avg_delay_percentage"),
        "median_delay_days",
    )


def task_performance(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per task category and critical flag: tasks and latest-status counts, mean completion."""
    dims = model.dim_tasks(tasks).select("task_id", "task_category", "critical_flag")
    latest = model.latest_task_status(updates).select("task_id", "status_flag", "actual_pct_complete")
    joined = dims.join(latest, "task_id", "left")
    actual = F.col("actual_pct_complete")
    agg = joined.groupBy("task_category", "critical_flag").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("status_flag") == "Completed").alias("completed"),
        F.count_if(F.col("status_flag") == "Blocked").alias("blocked"),
        F.count_if(F.col("status_flag") == "In Progress").alias("in_progress"),
        F.sum(to_units(actual, 2)).alias("_u"), F.count(actual).alias("_n"),
    )
    return agg.select("task_category", "critical_flag", "tasks", "completed", "blocked", "in_progress",
                      half_up_mean("_u", "_n", 2, 2).alias("avg_completion_pct"))


def issue_tracking(issues: DataFrame) -> DataFrame:
    """Per reported month, type and severity: issues, open issues, mean approval delay."""
    facts = model.fact_issues(issues)
    agg = facts.groupBy(F.trunc("reported_date", "month").alias("month"), "issue_type", "severity").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("issue_status") == "Open").alias("open_issues"),
        F.sum(F.col("approval_delay_days").cast("long")).alias("_u"),
        F.count("approval_delay_days").alias("_n"),
    )
    return agg.select("month", "issue_type", "severity", "issues", "open_issues",
                      half_up_mean("_u", "_n", 0, 2).alias("avg_approval_delay_days"))


def weather_delay_analysis(weather: DataFrame, updates: DataFrame) -> DataFrame:
    """Per project and month: weather day counts beside reports citing weather."""
    rain, temp = F.col("rainfall_mm"), F.col("temperature_c")
    w = weather.groupBy("project_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("logged_days"),
        F.count_if(L.is_label("work_stop_flag", "Y")).alias("stopped_days"),
        F.count_if(rain > 100).alias("heavy_rain_days"),
        F.count_if((temp > 40) | (temp < 5)).alias("extreme_temp_days"),
    )
    p = (model.distinct_progress(updates).where(L.is_label("delay_reason_code", "Weather Impact"))
         .groupBy("project_id", F.trunc("update_date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("weather_impact_updates")))
    joined = w.join(p, ["project_id", "month"], "full_outer")
    return joined.select("project_id", "month",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                           ["logged_days", "stopped_days", "heavy_rain_days", "extreme_temp_days",
                            "weather_impact_updates"]])


def delay_root_causes(updates: DataFrame) -> DataFrame:
    """Per reason: reports citing it, distinct tasks, and its share of reasoned reports.

    Distinct tasks per reason come from a (reason, task) aggregate rather than a
    distinct-count, so the hot reason is pre-aggregated map-side.
    """
    rows = (model.distinct_progress(updates)
            .select(L.reason_code("delay_reason_code").alias("reason_code"), "task_id")
            .where(F.col("reason_code").isNotNull()))
    per_task = rows.groupBy("reason_code", "task_id").agg(F.count(F.lit(1)).alias("_r"))
    per_reason = per_task.groupBy("reason_code").agg(F.sum("_r").alias("updates"),
                                                     F.count(F.lit(1)).alias("tasks"))
    # One row per reason code remains, so the share's denominator is a window over that small set.
    all_reasoned = F.sum("updates").over(Window.partitionBy())
    return per_reason.select(
        "reason_code", L.reason_category("reason_code").alias("reason_category"),
        F.col("updates").cast("bigint").alias("updates"), F.col("tasks").cast("bigint").alias("tasks"),
        half_up_ratio(F.col("updates") * 100, all_reasoned, 2).alias("share_pct"))


def delay_reason_trend(updates: DataFrame) -> DataFrame:
    """Monthly reports per reason and each reason's share of that month's reasoned reports."""
    rows = (model.distinct_progress(updates)
            .select(F.trunc("update_date", "month").alias("month"),
                    L.reason_code("delay_reason_code").alias("reason_code"))
            .where(F.col("reason_code").isNotNull()))
    per = rows.groupBy("month", "reason_code").agg(F.count(F.lit(1)).alias("reports"))
    month_total = F.sum("reports").over(Window.partitionBy("month"))
    return per.select("month", "reason_code", "reports",
                      half_up_ratio(F.col("reports") * 100, month_total, 2).alias("share_pct"))


def issue_audit_counts(issues: DataFrame) -> DataFrame:
    """One row: total, open and high-severity issues."""
    return issues.agg(F.count(F.lit(1)).alias("total_issues"),
                      F.count_if(L.is_label("issue_status", "Open")).alias("open_issues"),
                      F.count_if(L.is_label("severity", "High")).alias("high_severity"))
