"""Sums for every mix of dimensions, from one pass over the reports."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.grouping import modal_spelling, text_key
from sitepulse.operators import model

#: Sketches hold 2**LOG_ENTRIES tasks exactly, and estimate more within about 1 %.
LOG_ENTRIES = 14


def _spelled(projects: DataFrame, column: str) -> DataFrame:
    """(project_id, column): a name that many projects share, in its most frequent spelling."""
    keyed = projects.select("project_id", column, text_key(column).alias("key"))
    names = modal_spelling(keyed, ["key"], column, column)
    return keyed.select("project_id", "key").join(names, "key").select("project_id", column)


def delay_reason_cube(projects: DataFrame, tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Reports and distinct tasks per delay reason, for every mix of state, contractor and task category.

    Reports are read once and reduced to one row per full combination with a sketch of its
    tasks. The eight mixes merge these few rows; distinct counts can't be added, but
    sketches can be merged.
    """
    cited = (model.distinct_progress(updates)
             .select("project_id", "task_id", L.reason_code("delay_reason_code").alias("reason_code"))
             .where("reason_code IS NOT NULL").groupBy("project_id", "task_id", "reason_code").agg(F.count(F.lit(1)).alias("reports")))
    kinds = model.dim_tasks(tasks).select("task_id", "task_category")
    base = (cited.join(_spelled(projects, "state"), "project_id", "left")
            .join(_spelled(projects, "contractor_name"), "project_id", "left").join(kinds, "task_id", "left")
            .groupBy("state", "contractor_name", "task_category", "reason_code")
            .agg(F.sum("reports").alias("reports"), F.theta_sketch_agg("task_id", LOG_ENTRIES).alias("tasks")))
    flags = ["by_state", "by_contractor", "by_category"]
    mixes = F.array(*(F.struct(*(F.lit(on).alias(flag) for flag, on in zip(flags, mix))) for mix in product([False, True], repeat=3)))
    split = base.select("*", F.inline(mixes)).select(*flags, *(
        F.when(F.col(flag), F.col(c)).alias(c) for flag, c in zip(flags, ["state", "contractor_name", "task_category"])),
        "reason_code", "reports", "tasks")
    return split.groupBy(*flags, "state", "contractor_name", "task_category", "reason_code").agg(
        F.sum("reports").alias("reports"),
        F.theta_sketch_estimate(F.theta_union_agg("tasks", LOG_ENTRIES)).cast("bigint").alias("approx_tasks"))
