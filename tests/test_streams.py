"""Streaming jobs: final results equal the batch definitions, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from sitepulse import sql as refsql
from sitepulse.plans import jobs
from sitepulse.sources.schemas import FEEDS
from sitepulse.streaming import alerts, issues
from tests.compare import assert_same, duck
from tests.conftest import feeds_dir


def _split_feed(src_root: str, name: str, parts: int, dst_root: str) -> list[str]:
    """Cut one feed file into ``parts`` files in arrival order (row order of the feed)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    folder = os.path.join(dst_root, "incoming", f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dst_root, "staged", f"{name}-{i:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _arrive(files: list[str], dst_root: str, name: str) -> None:
    folder = os.path.join(dst_root, "incoming", f"{name}.parquet")
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def test_weather_alerts_and_intake(spark):
    root = feeds_dir("odd")
    assert_same(jobs.weather_stop_alert_stream(spark, root), duck(root), refsql.reference_sql("weather_stop_alert_stream"))
    assert_same(jobs.issue_intake_stream(spark, root), duck(root), refsql.reference_sql("issue_intake_stream"))


def _feed_in_batches(spark, name: str, batches: list[list[dict]]) -> str:
    """Write made-up feed rows as files that a stream takes one by one, in this order."""
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), f"{name}.parquet")
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        schema = FEEDS[name]
        frame = spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)
        table = frame.toArrow()
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # streams take the oldest file first
    return os.path.dirname(folder)


def test_a_late_issue_merges_two_bursts(spark):
    issue = lambda number, text, kind="NCR": {"issue_id": number, "project_id": 7, "reported_date": dt.date.fromisoformat(text), "issue_type": kind}
    root = _feed_in_batches(spark, "issues_ncr_rfi", [
        [issue(1, "2024-03-01"), issue(2, "2024-03-02"), issue(3, "2024-03-04", " safety")],
        [issue(4, "2024-03-18"), issue(5, "2024-03-25"), issue(6, "2024-03-26")], [issue(7, "2024-08-01")]])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = issues.issue_burst_stream(spark, root, out_dir=out, max_files=1).collect()
    assert sorted((str(r.burst_start), str(r.burst_end), r.issues) for r in rows) == [
        ("2024-03-01", "2024-03-04", 3), ("2024-03-18", "2024-03-26", 3)]
    late = _feed_in_batches(spark, "issues_ncr_rfi", [[issue(8, "2024-03-11")]])
    shutil.copy(os.path.join(late, "issues_ncr_rfi.parquet", "0.parquet"), os.path.join(root, "issues_ncr_rfi.parquet", "late.parquet"))
    rows = issues.issue_burst_stream(spark, root, out_dir=out, max_files=1).collect()  # goes on where it stopped
    assert [(str(r.burst_start), str(r.burst_end), r.issues, r.safety_issues) for r in rows] == [("2024-03-01", "2024-03-26", 7, 1)]


def test_blocking_issues_after_restart_and_late_reports(spark):
    """The feeds arrive in four parts, the newest first, with a stop between."""
    root = feeds_dir("odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = "issues_ncr_rfi", "task_progress_updates"
    files = {name: _split_feed(root, name, 4, work) for name in names}
    for part in (slice(2, 4), slice(0, 2)):
        for name in names:
            _arrive(files[name][part], work, name)
        result = issues.issue_blocking_stream(spark, os.path.join(work, "incoming"), out_dir=os.path.join(work, "out"), max_files=1)
    assert_same(result, duck(root), refsql.reference_sql("issue_blocking_stream"))


def test_high_risk_alerts_after_restart_and_late_rows(spark):
    """The feeds arrive newest first, in two runs: late rows withdraw alerts, and none is raised twice in a row."""
    root = feeds_dir("odd")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(work, "out")
    names = "task_progress_updates", "weather_log", "issue_status_history", "project_end_history"
    files = {name: _split_feed(root, name, 3, work) for name in names}
    for name in ("projects", "tasks", "issues_ncr_rfi"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), os.path.join(work, "incoming"))
    for part in (slice(1, 3), slice(0, 1)):
        for name in names:
            _arrive(files[name][part], work, name)
        result = alerts.high_risk_alert_stream(spark, os.path.join(work, "incoming"), out_dir=out, max_files=1)
    assert_same(result, duck(root), refsql.reference_sql("high_risk_alert_stream"))
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))  # no task keeps all facts in memory
    told = {}
    for r in sorted(spark.read.parquet(os.path.join(out, "notices")).collect(), key=lambda r: r.batch):
        told.setdefault((r.project_id, r.alert_date), []).append((r.raised, r.risk_score, r.previous_score, r.main_factor))
    assert any(not raised for notes in told.values() for raised, *_ in notes)
    assert all(a != b for notes in told.values() for a, b in zip(notes, notes[1:]))
