"""Sketch-based and sampled jobs against exact answers."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.functions.ordering import rank_within_groups, sequential_ids
from sitepulse.operators import approx, model, timeseries
from sitepulse.plans import jobs
from sitepulse.sources.feeds import read_feed
from tests.conftest import feeds_dir


def test_approx_tasks_by_reason_bounds(spark):
    root = feeds_dir("odd")
    got = {r.reason_code: (r.approx_tasks, r.reports) for r in jobs.approx_tasks_by_reason(spark, root).collect()}
    rows = (model.distinct_progress(read_feed(spark, "task_progress_updates", root))
            .select(L.reason_code("delay_reason_code").alias("r"), "task_id").where("r IS NOT NULL"))
    exact = {r.r: (r.t, r.n) for r in rows.groupBy("r").agg(F.countDistinct("task_id").alias("t"),
                                                           F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for code, (t, n) in exact.items():
        a, reports = got[code]
        assert reports == n
        assert a == t if t < 100 else abs(a - t) <= 0.05 * t


def test_slip_quantiles_rank_tolerance(spark):
    root = feeds_dir("sf0.01")
    f_tasks, f_upd = read_feed(spark, "tasks", root), read_feed(spark, "task_progress_updates", root)
    got = {r.task_category: r for r in approx.approx_slip_quantiles(f_tasks, f_upd).collect()}
    slip = timeseries.task_completion_slippage(f_tasks, f_upd).where("slip_days IS NOT NULL") \
        .join(model.dim_tasks(f_tasks).select("task_id", "task_category"), "task_id")
    groups = {}
    for r in slip.select("task_category", "slip_days").collect():
        groups.setdefault(r.task_category, []).append(r.slip_days)
    assert set(groups) == set(got)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50_slip), (0.9, got[cat].p90_slip)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_blocking_tasks_bounds(spark):
    root = feeds_dir("odd")
    got = {r.task_id: r.approx_blocked for r in jobs.approx_blocking_heavy_tasks(spark, root).collect()}
    blocked = model.distinct_progress(read_feed(spark, "task_progress_updates", root)) \
        .where(L.is_label("status_flag", "Blocked"))
    counts = {r.task_id: r.c for r in blocked.groupBy("task_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    for t, c in counts.items():
        if c >= 0.001 * total:
            assert t in got
        if c < 0.0005 * total:
            assert t not in got
    for t, a in got.items():
        assert counts[t] - 0.0005 * total <= a <= counts[t]


def test_sample_quota_and_membership(spark):
    root = feeds_dir("odd")
    sample = jobs.sampled_report_audit(spark, root)
    again = jobs.sampled_report_audit(spark, root)
    assert sorted(sample.collect()) == sorted(again.collect())
    rows = model.distinct_progress(read_feed(spark, "task_progress_updates", root))
    sizes = {r.project_id: r.n for r in rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = {r.project_id: r.k for r in sample.groupBy("project_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    for p, n in sizes.items():
        assert taken.get(p, 0) == max(1, math.floor(0.01 * n + 0.5))
    assert sample.subtract(rows.select(*sample.columns)).count() == 0
    assert sample.distinct().count() == sample.count()


def test_rank_within_groups_with_one_huge_group(spark):
    # Made-up rows: group 0 holds 90% of the rows, so it spans several range partitions.
    df = spark.range(0, 20000).select((F.when(F.col("id") % 10 == 0, F.col("id") % 7 + 1).otherwise(0)).alias("g"),
                                      ((F.col("id") * 7919) % 20011).alias("v"))
    ranked = rank_within_groups(df, "g", ["v"], "r", partitions=8)
    check = ranked.groupBy("g").agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.count(F.lit(1)).alias("n"),
                                    F.countDistinct("r").alias("d"))
    for r in check.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    w_ok = ranked.alias("a").join(ranked.alias("b"), (F.col("a.g") == F.col("b.g")) & (F.col("a.r") + 1 == F.col("b.r"))) \
        .where(F.col("a.v") > F.col("b.v")).count()
    assert w_ok == 0


def test_sequential_ids_are_dense(spark):
    df = spark.createDataFrame([(c,) for c in ["b", "a", "Zeta", "é", "c", "A"]], "code string")
    got = [(r.i, r.code) for r in sequential_ids(df, ["code"], "i", partitions=3).orderBy("i").collect()]
    assert got == list(enumerate(sorted(["b", "a", "Zeta", "é", "c", "A"]), start=1))


def test_sampling_reads_the_reports_once_the_quotas_are_known(spark, monkeypatch):
    pools = []
    monkeypatch.setattr(approx, "rank_within_groups", lambda pool, *args: pools.append(pool) or rank_within_groups(pool, *args))
    jobs.sampled_report_audit(spark, feeds_dir("odd"))
    plan = pools[0]._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"remarks#\d+\] parquet", plan)) <= 1
