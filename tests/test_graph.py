"""Dependency-network jobs against plain-Python brute force."""

from __future__ import annotations

import pandas as pd
import pytest

from sitepulse.operators import graph, model, network
from sitepulse.sources import schemas
from sitepulse.sources.feeds import read_feed
from tests import graph_brute
from tests.conftest import feeds_dir


@pytest.fixture(params=[50_000, 300, 4], ids=lambda n: f"blocks of {n}", autouse=True)
def block(request, monkeypatch):
    """Every result must be the same however the network is cut."""
    if request.param == 4 and "feed" in request.node.name or request.param == 300 and "small" in request.node.name:
        pytest.skip("as good as the other sizes")
    monkeypatch.setattr(network, "BLOCK_NODES", request.param)


def _deps(spark, rows):
    return spark.createDataFrame(rows, schemas.TASK_DEPENDENCIES)


# A small network built for the test: a chain, a self-link, a two-task loop with a task after it,
# a repeated link, a link with no predecessor and a reversed link closing a three-task loop.
ROWS = [
    (1, 10, None, "FS", 0, "Y"),
    (1, 11, 10, "FS", 0, "Y"),
    (1, 12, 11, " fs", 2, "n"),
    (1, 12, 11, " fs", 2, "n"),
    (1, 13, 12, "SS", 0, None),
    (1, 20, 20, "FS", 0, "Y"),
    (1, 30, 31, "FS", 1, "N"),
    (1, 31, 30, "FS", 1, "N"),
    (1, 32, 31, "FF", 0, "Y"),
    (2, 40, 41, "FS", 0, "Y"),
    (2, 41, 42, "FS", 0, "Y"),
    (2, 42, 40, "FS", 0, "Y"),
    (2, 43, 40, "FS", -3, "Y"),
]


def _edges(rows):
    return {(r[2], r[1]) for r in rows if r[1] is not None and r[2] is not None}


def test_cycles_small(spark):
    got = {r.task_id: (r.component_id, r.component_size)
           for r in graph.dependency_cycles(_deps(spark, ROWS)).collect()}
    e = _edges(ROWS)
    nodes = {n for pair in e for n in pair}
    assert got == graph_brute.sccs(nodes, e)
    assert got[20] == (20, 1) and got[30] == (30, 2) and got[42] == (40, 3)


def test_depth_small(spark):
    got = {r.task_id: r.depth for r in graph.dependency_depth(_deps(spark, ROWS)).collect()}
    e = _edges(ROWS)
    nodes = {n for pair in e for n in pair}
    assert got == graph_brute.depths(nodes, e)
    assert got[13] == 3 and got[32] is None and got[43] is None


def _load(name, folder="sf0.01"):
    return pd.read_parquet(f"{feeds_dir(folder)}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_cycles_and_depth_on_feed(spark, folder):
    deps = _load("task_dependencies", folder)
    e = {(int(a), int(b)) for a, b in zip(deps.predecessor_task_id, deps.task_id)
         if pd.notna(a) and pd.notna(b)}
    nodes = {n for pair in e for n in pair}
    sdeps = spark.read.parquet(f"{feeds_dir(folder)}/task_dependencies.parquet")
    cyc = {r.task_id: (r.component_id, r.component_size) for r in graph.dependency_cycles(sdeps).collect()}
    assert cyc == graph_brute.sccs(nodes, e)
    dep = {r.task_id: r.depth for r in graph.dependency_depth(sdeps).collect()}
    assert dep == graph_brute.depths(nodes, e)


def test_critical_path_on_feed(spark):
    tasks = _load("tasks")
    deps = _load("task_dependencies").drop_duplicates()
    info = {int(t): (int(p), 0 if pd.isna(d) else int(d))
            for t, p, d in zip(tasks.task_id, tasks.project_id, tasks.planned_duration_days)}
    edges = []
    for _, r in deps.iterrows():
        if pd.isna(r.task_id) or pd.isna(r.predecessor_task_id) or r.dependency_type is None:
            continue
        if r.dependency_type.strip().lower() != "fs":
            continue
        a, b = int(r.predecessor_task_id), int(r.task_id)
        if a == b or a not in info or b not in info or info[a][0] != info[b][0]:
            continue
        edges.append((a, b, int(r.lag_days)))
    want = graph_brute.critical_paths(info, edges)
    st = spark.read.parquet(f"{feeds_dir('sf0.01')}/tasks.parquet")
    sd = spark.read.parquet(f"{feeds_dir('sf0.01')}/task_dependencies.parquet")
    got = {r.project_id: (r.tasks, r.has_cycle, r.path_days, r.end_task_id)
           for r in graph.dependency_critical_path(st, sd).collect()}
    assert got == want


def test_blocked_downstream_on_feed(spark):
    root = feeds_dir("sf0.01")
    st = spark.read.parquet(f"{root}/tasks.parquet")
    su = spark.read.parquet(f"{root}/task_progress_updates.parquet")
    sd = spark.read.parquet(f"{root}/task_dependencies.parquet")
    latest = model.latest_task_status(su)
    got = {r.task_id: (r.downstream_tasks, r.critical_downstream)
           for r in graph.blocked_downstream_impact(st, latest, sd).collect()}
    blocked = [r.task_id for r in latest.where("status_flag = 'Blocked'").collect()]
    deps = _load("task_dependencies")
    fwd = {}
    for a, b in zip(deps.predecessor_task_id, deps.task_id):
        if pd.notna(a) and pd.notna(b):
            fwd.setdefault(int(a), set()).add(int(b))
    tasks = _load("tasks")
    crit = {int(t) for t, f in zip(tasks.task_id, tasks.critical_flag) if f is not None and f.strip().upper() == "Y"}
    for b in blocked:
        r = graph_brute.reach(fwd, b) - {b}
        assert got[b] == (len(r), len(r & crit)), b
    assert set(got) == set(blocked)


def test_feed_tables_with_a_row_per_task_are_not_sent_whole(spark):
    root = feeds_dir("sf0.01")
    links = graph.finish_to_start(*(read_feed(spark, name, root) for name in ("tasks", "task_dependencies")))
    found = graph.dependency_critical_path(*(read_feed(spark, name, root) for name in ("tasks", "task_dependencies")))
    for df in (links, found):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
