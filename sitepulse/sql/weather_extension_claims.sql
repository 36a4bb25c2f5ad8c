, span AS (
  SELECT tk.task_id, tk.project_id, min(uc.actual_start_date) AS began,
    coalesce(min(uc.update_date) FILTER (WHERE status_clean = 'Completed') - 1, max(uc.update_date)) AS ended
  FROM tk JOIN uc USING (task_id) WHERE tk.critical_flag = 'Y' GROUP BY ALL),
stop AS (SELECT DISTINCT project_id, date FROM wl WHERE stop_clean = 'Y'),
day AS (
  SELECT span.task_id, span.project_id, stop.date,
    (SELECT coalesce(status_clean = 'Blocked', FALSE) AND reason_clean IS DISTINCT FROM 'Weather Impact'
     FROM uc WHERE uc.task_id = span.task_id AND uc.update_date <= stop.date
     ORDER BY update_date DESC, update_id DESC, actual_pct_complete DESC NULLS LAST, planned_pct_complete DESC NULLS LAST,
       status_flag DESC NULLS LAST, delay_reason_code DESC NULLS LAST, project_id DESC LIMIT 1) AS held
  FROM span JOIN stop ON stop.project_id = span.project_id AND stop.date BETWEEN began AND ended)
SELECT task_id, project_id, count(*) AS stop_days, count(*) FILTER (WHERE held) AS blocked_days,
  count(*) - count(*) FILTER (WHERE held) AS claimable_days
FROM day GROUP BY ALL
