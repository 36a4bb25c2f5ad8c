SELECT project_id, actual_delay_days,
  CASE WHEN total_tasks = 0 THEN NULL
    ELSE CAST(((2 * blocked_tasks_count * 10000 + total_tasks) // (2 * total_tasks)) / 100.0 AS DECIMAL(10,2)) END AS blocked_pct,
  work_stop_days, open_issues, risk_score, risk_category
FROM scored
