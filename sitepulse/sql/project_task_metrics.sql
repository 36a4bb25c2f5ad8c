SELECT pr.project_id,
  CAST(coalesce(a_tasks.total_tasks, 0) AS BIGINT) AS total_tasks,
  CAST(coalesce(a_tasks.critical_tasks_count, 0) AS BIGINT) AS critical_tasks_count,
  CAST(coalesce(CASE WHEN actual_n > 0 THEN ((2 * actual_units + actual_n) // (2 * actual_n)) / 100.0 END, 0) AS DECIMAL(10,2)) AS avg_completion_pct,
  CAST(coalesce(round(velocity_raw, 3), 0) AS DECIMAL(10,3)) AS avg_progress_velocity,
  CAST(coalesce(blocked_tasks_count, 0) AS BIGINT) AS blocked_tasks_count,
  CAST(coalesce(completed_tasks_count, 0) AS BIGINT) AS completed_tasks_count,
  CAST(coalesce(in_progress_tasks_count, 0) AS BIGINT) AS in_progress_tasks_count
FROM pr LEFT JOIN a_tasks USING (project_id) LEFT JOIN a_latest USING (project_id)
