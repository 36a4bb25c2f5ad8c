, v AS (
  SELECT 'delay_days' AS metric, CAST(actual_delay_days AS DOUBLE) AS value FROM inputs
  UNION ALL SELECT 'blocked_pct', CASE WHEN total_tasks > 0 THEN CAST(blocked_tasks_count AS DOUBLE) * 100.0 / total_tasks END FROM inputs
  UNION ALL SELECT 'work_stop_days', CAST(work_stop_days AS DOUBLE) FROM inputs
  UNION ALL SELECT 'open_issues', CAST(open_issues AS DOUBLE) FROM inputs
  UNION ALL SELECT 'avg_completion_pct', CAST(coalesce(CASE WHEN actual_n > 0 THEN ((2 * actual_units + actual_n) // (2 * actual_n)) / 100.0 END, 0) AS DOUBLE)
    FROM pr LEFT JOIN a_latest USING (project_id)
  UNION ALL SELECT 'avg_progress_velocity', CAST(coalesce(round(velocity_raw, 3), 0) AS DOUBLE) FROM pr LEFT JOIN a_latest USING (project_id))
, a AS (SELECT metric, count(value) AS n, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
          stddev_samp(value) AS sd FROM v WHERE value IS NOT NULL GROUP BY metric)
SELECT metric, CAST(n AS BIGINT) AS n, min_value, max_value, mean_value,
  CASE WHEN n >= 2 AND mean_value <> 0 THEN 100.0 * sd / mean_value END AS cv_pct,
  coalesce(CASE WHEN n >= 2 AND mean_value <> 0 THEN 100.0 * sd / mean_value END >= 15, false) AS keep
FROM a
