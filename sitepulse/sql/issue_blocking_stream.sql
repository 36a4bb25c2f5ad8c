, hit AS (
  SELECT i.issue_id, i.task_id, i.project_id, i.reported_date, min(uc.update_date) AS blocked_on
  FROM iss i JOIN uc ON uc.task_id = i.task_id AND uc.status_clean = 'Blocked' AND uc.update_date BETWEEN i.reported_date AND i.reported_date + 14
  GROUP BY ALL)
SELECT *, blocked_on - reported_date AS days_to_block FROM hit
WHERE (SELECT coalesce(status_clean = 'Blocked', FALSE) FROM uc WHERE uc.task_id = hit.task_id AND uc.update_date < hit.reported_date
  ORDER BY update_date DESC, update_id DESC, (coalesce(status_clean, '') = 'Blocked') DESC LIMIT 1) IS NOT TRUE
