"""Float and finish forecasts against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd
import pytest

from sitepulse.operators import network, schedule
from sitepulse.plans import jobs
from sitepulse.sources import schemas
from tests import graph_brute
from tests.conftest import feeds_dir


REPORT = ("update_id long, task_id long, project_id long, update_date date, planned_pct_complete int, actual_pct_complete int, "
          "actual_start_date date, actual_finish_date string, status_flag string, delay_reason_code string, remarks string")


def _floats(tasks: dict, links: list) -> dict:
    """tasks: id -> (project, days); links: (before, after, lag) without those to drop."""
    before, after = defaultdict(list), defaultdict(list)
    for a, b, lag in links:
        before[b].append((a, lag))
        after[a].append((b, lag))
    early, late = {}, {}

    def start(t):
        if t not in early:
            early[t] = max([0] + [start(a) + tasks[a][1] + lag for a, lag in before[t]])
        return early[t]

    length = defaultdict(int)
    for t, (project, days) in tasks.items():
        length[project] = max(length[project], start(t) + days)

    def latest(t):
        if t not in late:
            late[t] = min([length[tasks[t][0]]] + [latest(b) - lag for b, lag in after[t]]) - tasks[t][1]
        return late[t]

    return {t: (early[t], latest(t), latest(t) - early[t]) for t in tasks}


def _read(name):
    return pd.read_parquet(f"{feeds_dir('sf0.01')}/{name}.parquet")


@pytest.mark.parametrize("block", [50_000, 150])
def test_float_on_feed(spark, monkeypatch, block):
    monkeypatch.setattr(network, "BLOCK_NODES", block)
    t, d = _read("tasks"), _read("task_dependencies").drop_duplicates()
    tasks = {int(i): (int(p), 0 if pd.isna(n) else int(n)) for i, p, n in zip(t.task_id, t.project_id, t.planned_duration_days)}
    links = [(int(a), int(b), int(lag)) for a, b, lag, kind in zip(d.predecessor_task_id.fillna(-1), d.task_id, d.lag_days, d.dependency_type)
             if str(kind).strip().lower() == "fs" and a in tasks and b in tasks and a != b and tasks[a][0] == tasks[b][0]]
    ends = {(a, b) for a, b, _ in links}
    circular = graph_brute.sccs({n for pair in ends for n in pair}, ends)
    free = [(a, b, lag) for a, b, lag in links if circular.get(a, (a,))[0] != circular.get(b, (b,))[0]]
    got = {r.task_id: r for r in jobs.task_float(spark, feeds_dir("sf0.01")).collect()}
    assert {i: (r.early_start, r.late_start, r.total_float) for i, r in got.items()} == _floats(tasks, free)
    assert {i for i, r in got.items() if r.in_cycle} == set(circular)
    assert min(r.total_float for r in got.values()) == 0


def _tasks(spark, rows):
    """(task, project, planned start, days) as a feed."""
    return spark.createDataFrame([(i, p, 1, "t", None, start, start, n, None, None, 1) for i, p, start, n in rows], schemas.TASKS)


def test_float_around_a_cycle(spark):
    day = dt.date(2024, 1, 1)
    tasks = _tasks(spark, [(1, 1, day, 5), (2, 1, day, 3), (3, 1, day, 4), (4, 1, day, 2), (5, 1, day, None), (6, 2, day, 7)])
    links = [(1, 2, 1, "FS", 0, "Y"), (1, 3, 2, "FS", 0, "Y"), (1, 2, 3, "FS", 0, "Y"), (1, 4, 3, "FS", -1, "Y"), (1, 4, 3, "SS", 9, "Y")]
    rows = schedule.task_float(tasks, spark.createDataFrame(links, schemas.TASK_DEPENDENCIES)).collect()
    assert {r.task_id: (r.early_start, r.late_start, r.total_float, r.in_cycle) for r in rows} == {
        1: (0, 0, 0, False), 2: (5, 5, 0, True), 3: (0, 3, 3, True), 4: (3, 6, 3, False), 5: (0, 8, 8, False), 6: (0, 0, 0, False)}


@pytest.mark.parametrize("block", [50_000, 3])
def test_forecast_of_a_network_worked_out_exactly(spark, monkeypatch, block):
    """Two tasks in a row beside a third, each taking half or twice its days: eight equally likely futures."""
    monkeypatch.setattr(network, "BLOCK_NODES", block)
    today = dt.date(2024, 3, 1)
    long_ago, soon = dt.date(2023, 1, 1), today + dt.timedelta(3)
    tasks = _tasks(spark, [(1, 1, long_ago, 20), (2, 1, long_ago, 6), (3, 1, soon, 14), (4, 1, long_ago, 9), (8, 2, long_ago, 10), (9, 2, long_ago, 10)])
    reports = [(1, 1, 50, None), (4, 1, 100, "Completed")]  # half of task 1 is done
    updates = [(i, task, project, today, 0, pct, long_ago, None, status, None, None) for i, (task, project, pct, status) in enumerate(reports)]
    for i, days in ((8, 5), (9, 20)):  # the finished tasks that overruns are drawn from
        updates.append((i, i, 2, long_ago + dt.timedelta(days), 0, 100, long_ago, None, "completed ", None, None))
    updates[1] = (*updates[1][:6], None, *updates[1][7:])  # no actual start, so no overrun
    projects = spark.createDataFrame([(p, "p", None, None, "s", "c", long_ago, due, None, None, None, None, None, None)
                                      for p, due in ((1, today + dt.timedelta(20)), (2, today))], schemas.PROJECTS)
    rows = schedule.project_finish_forecast(
        projects, tasks, spark.createDataFrame(updates, REPORT),
        spark.createDataFrame([(1, 2, 1, "FS", 2, "Y"), (1, 2, 4, "FS", 90, "Y")], schemas.TASK_DEPENDENCIES)).collect()
    finish = sorted(max(10 * a + 2 + 6 * b, 3 + 14 * c) for a in (0.5, 2) for b in (0.5, 2) for c in (0.5, 2))
    assert [r.project_id for r in rows] == [1] and rows[0].unfinished_tasks == 3
    day = {"p50": (rows[0].p50_finish - today).days, "p80": (rows[0].p80_finish - today).days}
    for name, share in (("p50", 0.5), ("p80", 0.8)):
        by = sum(math.ceil(f) <= day[name] for f in finish) / 8
        before = sum(math.ceil(f) < day[name] for f in finish) / 8
        assert by >= share - 0.05 and before <= share + 0.05
    assert abs(rows[0].late_pct - 100 * sum(f > 20 for f in finish) / 8) < 5


def test_forecast_on_feed(spark):
    rows = {r.project_id: r for r in jobs.project_finish_forecast(spark, feeds_dir("sf0.01")).collect()}
    t, u = _read("tasks"), _read("task_progress_updates")
    assert rows and all(r.p50_finish <= r.p80_finish and 0 <= r.late_pct <= 100 for r in rows.values())
    latest = u.sort_values(["update_date", "update_id"]).groupby("task_id").tail(1).set_index("task_id")
    status = latest.status_flag.str.strip().str.lower()
    done = set(status[status == "completed"].index)
    open_tasks = t[~t.task_id.isin(done)].groupby("project_id").size()
    assert {p: r.unfinished_tasks for p, r in rows.items()} == {int(p): n for p, n in open_tasks.items() if p in set(_read("projects").project_id)}


def test_tasks_are_not_sent_whole_for_their_float(spark):
    plan = jobs.task_float(spark, feeds_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


def test_no_array_is_null_where_python_reads_it(spark, monkeypatch):
    """Spark takes time with the square of a batch to hand over NULLs among arrays."""
    settle = network._settle

    def checked(width, spans):
        run = settle(width, spans)

        def without_nulls(nodes, links):
            assert not any(column.null_count for table in (nodes, links) for column in table.columns)
            return run(nodes, links)
        return without_nulls

    monkeypatch.setattr(network, "_settle", checked)
    monkeypatch.setattr(network, "BLOCK_NODES", 3)
    nodes = spark.range(1, 10).selectExpr("id", "2 AS weight", "0 AS base", "id <> 3 AS told")
    links = spark.createDataFrame([(i, i + 1, 1) for i in range(1, 9)] + [(8, 7, 0)], "src long, dst long, lag long")
    found = {r.id: (r.value, r.done) for r in network.settle(network.Blocks(nodes, links)).collect()}
    across = found.pop(3)  # has a value only if another block needs it
    assert across in (([8.0], True), ([], True))
    assert found == {i: ([3.0 * i - 1], True) if i < 7 else ([], False) for i in range(1, 10) if i != 3}
