"""Learned jobs: output shape and held-out accuracy where labels allow."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitepulse.functions import labels as L
from sitepulse.operators import learn, timeseries
from sitepulse.plans import jobs
from sitepulse.sources.feeds import read_feed
from tests.conftest import feeds_dir


def auc(pairs: list[tuple[float, int]]) -> float:
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_overrun_model_held_out_auc(spark):
    root = feeds_dir("sf0.01")
    scored = jobs.task_overrun_model(spark, root)
    assert scored.where((F.col("p_overrun") < 0) | (F.col("p_overrun") > 1)).count() == 0
    assert scored.select("task_id").distinct().count() == scored.count()
    labels = timeseries.task_completion_slippage(read_feed(spark, "tasks", root),
                                                 read_feed(spark, "task_progress_updates", root)) \
        .where("slip_days IS NOT NULL").select("task_id", (F.col("slip_days") > 0).cast("int").alias("y"))
    held = scored.join(labels, "task_id").where(F.col("task_id") % 10 == 0).collect()
    pairs = [(r.p_overrun, r.y) for r in held]
    if sum(y for _, y in pairs) >= 10 and sum(1 - y for _, y in pairs) >= 10:
        assert auc(pairs) >= 0.65


def test_delay_classifier_shape_and_auc(spark):
    root = feeds_dir("sf0.1")
    scored = jobs.delay_risk_classifier(spark, root)
    projects = read_feed(spark, "projects", root)
    assert scored.count() == projects.count()
    assert scored.where((F.col("p_off_track") < 0) | (F.col("p_off_track") > 1)).count() == 0
    assert scored.where((F.col("p_off_track") >= 0.5) != (F.col("predicted") == 1)).count() == 0
    status = F.col("current_project_status")
    lab = projects.select("project_id", F.when(L.is_label(status, "Delayed") | L.is_label(status, "Critical"), 1)
                          .when(L.is_label(status, "On Track"), 0).alias("y")).where("y IS NOT NULL")
    held = scored.join(lab, "project_id").where(F.col("project_id") % 10 == 0).collect()
    pairs = [(r.p_off_track, r.y) for r in held]
    if sum(y for _, y in pairs) >= 10 and sum(1 - y for _, y in pairs) >= 10:
        assert auc(pairs) >= 0.60


def test_segmentation_assigns_every_project(spark):
    root = feeds_dir("sf0.01")
    seg = jobs.project_segmentation(spark, root)
    assert seg.count() == read_feed(spark, "projects", root).count()
    assert seg.where("segment < 0 OR segment >= 4 OR segment_label IS NULL").count() == 0


def _made_up_features(spark, rows: list[dict]):
    """Project features made up for the test: noise around 10 but for the given means."""
    draw = random.Random(4)
    table = [(i, row.get("status"), *(abs(draw.gauss(row.get(c, 10), 2)) for c in learn.PROJECT_FEATURES)) for i, row in enumerate(rows)]
    return spark.createDataFrame(table, "project_id long, current_project_status string, "
                                 + ", ".join(f"{c} double" for c in learn.PROJECT_FEATURES))


def test_segmentation_finds_groups_again(spark):
    kinds = [{}, {"actual_delay_days": 90}, {"work_stop_days": 80}, {"open_issues": 60}]
    seg = learn.project_segmentation(_made_up_features(spark, [kinds[i % 4] for i in range(400)])).collect()
    groups = {(r.project_id % 4, r.segment, r.segment_label) for r in seg}
    assert len(groups) == 4 and len({segment for _, segment, _ in groups}) == 4
    assert {kind: label for kind, _, label in groups if kind} == {
        1: "high actual_delay_days", 2: "high work_stop_days", 3: "high open_issues"}


def test_delay_classifier_on_projects_it_has_not_seen(spark):
    kinds = [{"status": "On Track"}, {"status": " delayed", "actual_delay_days": 12, "open_issues": 12}, {"status": "Critical", "actual_delay_days": 14}]
    scored = learn.delay_risk_classifier(_made_up_features(spark, [kinds[i * 7 % 3] for i in range(1500)])).collect()
    held = [(r.p_off_track, int(r.project_id * 7 % 3 > 0)) for r in scored if r.project_id % 10 == 0]
    assert min(sum(y for _, y in held), sum(1 - y for _, y in held)) >= 40 and auc(held) >= 0.75
