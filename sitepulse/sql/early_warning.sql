, crit AS (
  SELECT tk.project_id, count(*) AS n FROM tk JOIN lt ON tk.task_id = lt.task_id
  WHERE tk.critical_flag = 'Y' AND lt.status_clean = 'Blocked' GROUP BY tk.project_id)
SELECT s.project_id, s.project_name, s.risk_score, s.actual_delay_days, CAST(coalesce(crit.n, 0) AS BIGINT) AS critical_risk_tasks
FROM scored s LEFT JOIN crit USING (project_id)
WHERE s.risk_category = 'High Risk' AND s.current_project_status = 'On Track'
