, o AS (SELECT *, lag(actual_pct_complete) OVER (PARTITION BY task_id ORDER BY update_date, update_id,
          actual_pct_complete NULLS FIRST, planned_pct_complete NULLS FIRST, status_flag NULLS FIRST,
          delay_reason_code NULLS FIRST, project_id, actual_start_date NULLS FIRST, actual_finish_date NULLS FIRST,
          remarks NULLS FIRST) AS previous_pct FROM ur)
SELECT update_id, task_id, project_id, update_date, previous_pct, actual_pct_complete AS actual_pct,
  CAST(previous_pct - actual_pct_complete AS DECIMAL(10,2)) AS drop_pct
FROM o WHERE previous_pct IS NOT NULL AND actual_pct_complete IS NOT NULL AND actual_pct_complete < previous_pct
