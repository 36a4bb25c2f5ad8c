"""What the dependency network says about dates: float per task, and when projects will really finish.

Both work on the finish-to-start links within a project. Tasks that depend on each
other in a circle can't be scheduled, so the links between them are dropped.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numeric import days_between
from sitepulse.functions.shipping import shipped
from sitepulse.operators import graph, model, network, timeseries
from sitepulse.sources import storage

#: Random futures per project, and how many are worked out together.
DRAWS, TOGETHER = 2048, 256
#: Steps in which past overruns are kept.
OVERRUNS = 4096


def schedulable_links(tasks: DataFrame, dependencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finish-to-start links (src, dst, lag) but for those inside a cycle, and the tasks (id) on cycles."""
    links = storage.materialize(graph.finish_to_start(tasks, dependencies).select("src", "dst", "lag"), "schedule")
    ends = links.select("src", "dst").distinct()
    nodes = ends.select(F.col("src").alias("id")).union(ends.select(F.col("dst").alias("id"))).distinct()
    circular = storage.materialize(graph.strongly_connected(nodes, ends), "schedule")
    src, dst = (circular.select(F.col("id").alias(end), F.col("component").alias(f"{end}_of")) for end in ("src", "dst"))
    inside = F.coalesce(F.col("src_of") == F.col("dst_of"), F.lit(False))
    free = links.join(src, "src", "left").join(dst, "dst", "left").where(~inside).select("src", "dst", "lag")
    return storage.materialize(free, "schedule"), circular.select("id")


def task_float(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per task: earliest and latest start in days from its project's start, and the float between them.

    A forward pass finds how early each task can start and so how long its project takes;
    a backward pass from that end, run as longest paths over reversed links with negated
    days, finds how late it may start. A NULL duration counts as 0 days.
    """
    links, circular = schedulable_links(tasks, dependencies)
    days = F.coalesce("planned_duration_days", F.lit(0)).cast("long")
    nodes = tasks.select(F.col("task_id").alias("id"), "project_id", days.alias("weight"), F.lit(0).alias("base"),
                         F.lit(True).alias("told"))
    forward = network.settle(network.Blocks(nodes, links)).select("id", F.get("value", F.lit(0)).cast("long").alias("early_finish"))
    early = storage.materialize(nodes.join(forward.hint("merge"), "id"), "schedule")
    length = early.groupBy("project_id").agg(F.max("early_finish").alias("length"))
    reversed_links = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "lag")
    last = early.join(length, early["project_id"].eqNullSafe(length["project_id"])).select("id", "weight", (-F.col("length")).alias("base"), "told")
    backward = network.settle(network.Blocks(last, reversed_links)).select("id", (-F.get("value", F.lit(0))).cast("long").alias("late_start"))
    start = F.col("early_finish") - F.col("weight")
    return (early.join(backward.hint("merge"), "id").join(circular.withColumn("circular", F.lit(True)), "id", "left")
            .select(F.col("id").alias("task_id"), "project_id", start.alias("early_start"), "late_start",
                    (F.col("late_start") - start).alias("total_float"), F.coalesce("circular", F.lit(False)).alias("in_cycle")))


def past_overruns(tasks: DataFrame, updates: DataFrame) -> list[float]:
    """Actual over planned duration of finished tasks, as ``OVERRUNS`` equally likely steps; 1 if none has finished."""
    done = timeseries.task_completion_slippage(tasks, updates).select("task_id", "actual_days") \
        .join(tasks.select("task_id", "planned_duration_days"), "task_id").where("actual_days > 0 AND planned_duration_days > 0")
    steps = [(i + 0.5) / OVERRUNS for i in range(OVERRUNS)]
    found = done.agg(F.percentile_approx(F.col("actual_days") / F.col("planned_duration_days"), steps, 1_000_000)).first()[0]
    return found or [1.0]


def _remaining_days(overruns: np.ndarray):
    """Remaining work times a random past overrun, per task and future; it hangs on the task's id alone."""
    def run(ids: np.ndarray, work: np.ndarray, part: int) -> np.ndarray:
        future = np.arange(part * TOGETHER, (part + 1) * TOGETHER, dtype=np.uint64)
        with np.errstate(over="ignore"):
            x = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + future * np.uint64(0xD1B54A32D192ED03)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
        return work[:, None] * overruns[(x >> np.uint64(33)) % np.uint64(len(overruns))]
    return run


def _finish_dates(today: date):
    """Quantiles of a project's finish over all futures, from the finish of its last task in each block."""
    def run(rows: pa.Table) -> pa.Table:
        parts = rows.column("part").to_numpy()
        days = np.array(rows.column("value").combine_chunks().flatten()).reshape(len(parts), -1)
        finish = np.sort(np.ceil(np.concatenate([days[parts == part].max(0) for part in np.unique(parts)]) - 1e-9))
        p50, p80 = (today + timedelta(int(finish[math.ceil(share * len(finish)) - 1])) for share in (0.5, 0.8))
        allowed = rows.column("allowed")[0].as_py()
        late = None if allowed is None else 100 * float((finish > allowed).mean())
        return pa.table({"project_id": rows.column("project_id").slice(0, 1), "p50_finish": [p50], "p80_finish": [p80],
                         "late_pct": pa.array([late], pa.float64())})
    return run


def project_finish_forecast(projects: DataFrame, tasks: DataFrame, updates: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per project with unfinished tasks: the dates by which it finishes with 50 and 80 % confidence, and its risk of being late.

    ``DRAWS`` random futures are followed through the network. In each, the rest of every
    task takes its planned share times the overrun of a finished task drawn at random,
    and starts once today, its planned start and the tasks before it allow. Each block
    of the network only reports when the last task of each project in it finishes.
    """
    today = updates.agg(F.max("update_date")).first()[0]
    if today is None:
        raise ValueError("no progress reports, so no date to forecast from")
    latest = model.latest_task_status(updates).select("task_id", "status_flag", "actual_pct_complete")
    share = 1 - F.coalesce("actual_pct_complete", F.lit(0)) / 100
    left = storage.materialize(
        tasks.join(latest, "task_id", "left").where(F.coalesce(F.col("status_flag") != "Completed", F.lit(True)))
        .join(projects.select("project_id", "planned_end_date").withColumnRenamed("planned_end_date", "due"), "project_id")
        .select(F.col("task_id").alias("id"), "project_id", "due",
                F.greatest(F.coalesce("planned_duration_days", F.lit(0)) * share, F.lit(0)).cast("double").alias("weight"),
                F.greatest(F.coalesce(days_between("planned_start_date", F.lit(today)), F.lit(0)), F.lit(0)).alias("base")), "schedule")
    links, _ = schedulable_links(tasks, dependencies)
    blocks = network.Blocks(left.select("id", "project_id", "weight", "base", F.lit(False).alias("told")), links)

    # a node after all tasks that a project has in a block
    end = F.xxhash64("project_id", "block", F.lit("end"))
    ends = blocks.nodes.select("project_id", "block", end.alias("id")).distinct()
    zero = F.lit(0.0)
    blocks.add(ends.select("id", "project_id", zero.alias("weight"), zero.alias("base"), F.lit(True).alias("told"), "block"),
               blocks.nodes.select(F.col("id").alias("src"), end.alias("dst"), zero.alias("lag"), F.col("block").alias("of"),
                                   F.col("block").alias("to")))
    finish = network.settle(blocks, TOGETHER, DRAWS // TOGETHER, _remaining_days(np.array(past_overruns(tasks, updates))))
    counts = left.groupBy("project_id").agg(F.count(F.lit(1)).alias("unfinished_tasks"), F.first("due").alias("due"))
    rows = finish.join(ends.select("id", F.col("project_id")), "id").join(counts, "project_id") \
        .select("project_id", "part", "value", days_between("due", F.lit(today)).alias("allowed"))
    dates = shipped(rows).groupBy("project_id").applyInArrow(
        _finish_dates(today), "project_id long, p50_finish date, p80_finish date, late_pct double")
    return counts.select("project_id", "unfinished_tasks").join(dates, "project_id")
