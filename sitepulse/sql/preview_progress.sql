SELECT * FROM ur ORDER BY update_id, update_date, task_id, project_id, planned_pct_complete NULLS LAST,
  actual_pct_complete NULLS LAST, actual_start_date NULLS LAST, actual_finish_date NULLS LAST, status_flag NULLS LAST,
  delay_reason_code NULLS LAST, remarks NULLS LAST LIMIT 5
