, feed_end AS (SELECT max(update_date) AS d FROM task_progress_updates)
, last AS (SELECT project_id, max(update_date) AS last_update_date FROM task_progress_updates GROUP BY project_id)
SELECT p.project_id, l.last_update_date, CAST(feed_end.d - l.last_update_date AS INTEGER) AS days_since_last,
  (l.last_update_date IS NULL OR feed_end.d - l.last_update_date > 14) AS is_stale
FROM projects p LEFT JOIN last l ON p.project_id = l.project_id, feed_end
