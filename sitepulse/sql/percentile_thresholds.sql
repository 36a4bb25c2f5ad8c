, v AS (
  SELECT 'delay_days' AS metric, CAST(actual_delay_days AS DOUBLE) AS value FROM inputs
  UNION ALL SELECT 'blocked_pct', CASE WHEN total_tasks > 0 THEN CAST(blocked_tasks_count AS DOUBLE) * 100.0 / total_tasks END FROM inputs
  UNION ALL SELECT 'work_stop_days', CAST(work_stop_days AS DOUBLE) FROM inputs
  UNION ALL SELECT 'open_issues', CAST(open_issues AS DOUBLE) FROM inputs)
SELECT metric, quantile_cont(value, 0.10) AS p10, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50,
  quantile_cont(value, 0.75) AS p75
FROM v WHERE value IS NOT NULL GROUP BY metric
