SELECT tk.project_id, tk.task_id, tk.task_name, tk.task_category, 'Y' AS critical_flag, lt.actual_pct_complete,
  lt.status_clean AS status_flag, lt.reason_clean AS delay_reason_code,
  CASE WHEN lt.status_clean = 'Blocked' THEN 'Critical Risk' WHEN lt.actual_pct_complete < 50 THEN 'High Risk'
    ELSE 'Medium Risk' END AS risk_level
FROM tk JOIN lt ON tk.task_id = lt.task_id
WHERE tk.critical_flag = 'Y'
