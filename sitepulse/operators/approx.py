"""Approximate and sampled views of the progress feed.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
keep the per-group state a few kilobytes whatever the group's size, and are
merged across tasks by Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.ordering import rank_within_groups
from sitepulse.operators import model, timeseries
from sitepulse.sources import storage


def approx_tasks_by_reason(updates: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct tasks per reason from a theta sketch of 2**``log_entries`` entries.

    Counts below the number of entries are exact; larger ones have a relative
    standard error under 1 %.
    """
    rows = (model.distinct_progress(updates)
            .select(L.reason_code("delay_reason_code").alias("reason_code"), "task_id")
            .where(F.col("reason_code").isNotNull()))
    return rows.groupBy("reason_code").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("task_id", log_entries)).cast("bigint").alias("approx_tasks"),
        F.count(F.lit(1)).alias("reports"))


def approx_slip_quantiles(tasks: DataFrame, updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completion slippage per task category.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most n / accuracy.
    """
    slip = timeseries.task_completion_slippage(tasks, updates).where(F.col("slip_days").isNotNull())
    cats = model.dim_tasks(tasks).select("task_id", "task_category")
    rows = slip.join(cats, "task_id", "inner")
    agg = rows.groupBy("task_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("slip_days", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("task_category", "n", F.col("_q")[0].cast("int").alias("p50_slip"),
                      F.col("_q")[1].cast("int").alias("p90_slip"))


def blocking_heavy_tasks(updates: DataFrame, support: float = 0.001) -> DataFrame:
    """Tasks holding at least ``support`` of all Blocked reports, with their counts.

    One aggregation pass: Blocked reports are counted per task with map-side
    combining, and the threshold is a scalar subquery over the same counts.
    Counts are exact, so they also satisfy any (support, support/2) heavy-hitter bound.
    """
    blocked = model.distinct_progress(updates).where(L.is_label("status_flag", "Blocked"))
    counts = blocked.groupBy("task_id").agg(F.count(F.lit(1)).alias("approx_blocked"))
    total = counts.select(F.sum("approx_blocked")).scalar()
    return counts.where(F.col("approx_blocked") >= total * F.lit(support))


SAMPLE_COLUMNS = ["update_id", "task_id", "project_id", "update_date", "actual_pct_complete", "status_flag",
                  "delay_reason_code"]


def sampled_report_audit(updates: DataFrame, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """Exactly max(1, round(fraction · n)) reports per project, drawn uniformly without replacement.

    Each distinct report gets a pseudo-random key from a seeded hash of its
    content (reruns draw the same rows). A project keeps its rows with the
    smallest keys. To avoid ranking whole projects, rows are first prefiltered
    to a key range expected to hold a few standard deviations more than the
    quota; a project that falls short keeps all its rows as candidates. The
    survivors are ranked with a skew-safe distributed rank.

    Repeats have equal keys, so they are told apart among the candidates alone. The
    quotas are stored first: a table known to be small is sent to the reports.
    """
    keyed = updates.select(*model.PROGRESS_COLUMNS, F.xxhash64(F.lit(seed), *model.PROGRESS_COLUMNS).alias("_u"))
    sizes = model.distinct_progress(updates).groupBy("project_id").agg(F.count(F.lit(1)).alias("_n"))
    quota = F.greatest(F.lit(1), F.floor(F.col("_n") * fraction + 0.5)).cast("long")
    target = F.least(F.lit(1.0), (quota + 5 * F.sqrt(quota) + 10) / F.col("_n"))
    plan = storage.materialize(sizes.select("project_id", quota.alias("_k"), target.alias("_p")), "sample")
    # xxhash64 is uniform over signed 64-bit integers; map it to [0, 1).
    unit = (F.col("_u").cast("double") / F.lit(2.0 ** 64)) + F.lit(0.5)
    with_plan = keyed.join(plan, "project_id")
    candidates = storage.materialize(with_plan.where(unit < F.col("_p")).dropDuplicates(), "sample")
    drawn = candidates.groupBy("project_id").agg(F.count(F.lit(1)).alias("_c"))
    short = storage.materialize(
        plan.join(drawn, "project_id", "left").where(F.coalesce("_c", F.lit(0)) < F.col("_k")).select("project_id"), "sample")
    pool = candidates.join(short, "project_id", "left_anti").unionByName(
        with_plan.join(short, "project_id", "left_semi").dropDuplicates())
    ranked = rank_within_groups(pool, "project_id", ["_u", "update_id"], "_rank")
    return ranked.where(F.col("_rank") <= F.col("_k")).select(*SAMPLE_COLUMNS)
