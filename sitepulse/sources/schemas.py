"""Declared schemas of the six raw feeds and the modelled tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEC2 = T.DecimalType(10, 2)
DEC3 = T.DecimalType(10, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROJECTS = _schema(
    ("project_id", T.LongType()), ("project_name", T.StringType()), ("project_type", T.StringType()),
    ("client_type", T.StringType()), ("state", T.StringType()), ("city", T.StringType()),
    ("start_date", T.DateType()), ("planned_end_date", T.DateType()), ("revised_end_date", T.DateType()),
    ("contract_duration_days", T.IntegerType()), ("project_value_cr", DEC2),
    ("contractor_name", T.StringType()), ("consultant_name", T.StringType()),
    ("current_project_status", T.StringType()),
)

TASKS = _schema(
    ("task_id", T.LongType()), ("project_id", T.LongType()), ("wbs_level", T.IntegerType()),
    ("task_name", T.StringType()), ("task_category", T.StringType()),
    ("planned_start_date", T.DateType()), ("planned_end_date", T.DateType()),
    ("planned_duration_days", T.IntegerType()), ("task_weight_pct", DEC2),
    ("critical_flag", T.StringType()), ("baseline_sequence_no", T.IntegerType()),
)

TASK_PROGRESS_UPDATES = _schema(
    ("update_id", T.LongType()), ("task_id", T.LongType()), ("project_id", T.LongType()),
    ("update_date", T.DateType()), ("planned_pct_complete", DEC2), ("actual_pct_complete", DEC2),
    ("actual_start_date", T.DateType()), ("actual_finish_date", T.StringType()),
    ("status_flag", T.StringType()), ("delay_reason_code", T.StringType()), ("remarks", T.StringType()),
)

ISSUES_NCR_RFI = _schema(
    ("issue_id", T.LongType()), ("project_id", T.LongType()), ("task_id", T.LongType()),
    ("issue_type", T.StringType()), ("severity", T.StringType()), ("reported_date", T.DateType()),
    ("resolved_date", T.StringType()), ("approval_delay_days", T.IntegerType()),
    ("issue_status", T.StringType()),
)

WEATHER_LOG = _schema(
    ("weather_id", T.LongType()), ("project_id", T.LongType()), ("date", T.DateType()),
    ("rainfall_mm", DEC2), ("temperature_c", DEC2), ("weather_severity", T.StringType()),
    ("work_stop_flag", T.StringType()),
)

TASK_DEPENDENCIES = _schema(
    ("project_id", T.LongType()), ("task_id", T.LongType()), ("predecessor_task_id", T.LongType()),
    ("dependency_type", T.StringType()), ("lag_days", T.IntegerType()),
    ("critical_dependency_flag", T.StringType()),
)

FEEDS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "tasks": TASKS,
    "task_progress_updates": TASK_PROGRESS_UPDATES,
    "issues_ncr_rfi": ISSUES_NCR_RFI,
    "weather_log": WEATHER_LOG,
    "task_dependencies": TASK_DEPENDENCIES,
}

# Change logs kept beside the feeds.
LOGS: dict[str, T.StructType] = {
    "issue_status_history": _schema(
        ("change_id", T.LongType()), ("issue_id", T.LongType()), ("change_date", T.DateType()), ("new_status", T.StringType())),
    "project_end_history": _schema(
        ("revision_id", T.LongType()), ("project_id", T.LongType()), ("revision_date", T.DateType()),
        ("revised_end_date", T.DateType())),
}

# Key column of each feed (task_dependencies has none).
FEED_KEYS = {
    "projects": "project_id",
    "tasks": "task_id",
    "task_progress_updates": "update_id",
    "issues_ncr_rfi": "issue_id",
    "weather_log": "weather_id",
}

# Declared VARCHAR lengths of the modelled text columns, per feed.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "projects": {
        "project_name": 200, "contractor_name": 200, "consultant_name": 200,
        "state": 100, "city": 100,
        "project_type": 50, "client_type": 50, "current_project_status": 50,
    },
    "tasks": {"task_name": 200, "task_category": 100, "critical_flag": 1},
    "task_progress_updates": {"delay_reason_code": 100, "status_flag": 50},
    "issues_ncr_rfi": {"issue_type": 50, "severity": 50, "issue_status": 50},
    "weather_log": {"weather_severity": 50, "work_stop_flag": 1},
}
