SELECT project_id, factor, value, points, CAST(weight AS DECIMAL(10,2)) AS weight,
  CAST(points * weight AS DECIMAL(10,2)) AS contribution
FROM (
  SELECT project_id, 'delay_days' AS factor, CAST(actual_delay_days AS DOUBLE) AS value, delay_points AS points, 0.40 AS weight FROM scored
  UNION ALL SELECT project_id, 'blocked_pct', CASE WHEN total_tasks > 0 THEN CAST(blocked_tasks_count AS DOUBLE) * 100.0 / total_tasks END, blocked_points, 0.30 FROM scored
  UNION ALL SELECT project_id, 'work_stop_days', CAST(work_stop_days AS DOUBLE), stop_points, 0.20 FROM scored
  UNION ALL SELECT project_id, 'open_issues', CAST(open_issues AS DOUBLE), open_points, 0.10 FROM scored
) f
