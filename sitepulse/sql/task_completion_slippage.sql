, a AS (SELECT task_id, min(update_date) FILTER (WHERE status_clean = 'Completed') AS completed_on,
               min(actual_start_date) AS started FROM uc GROUP BY task_id)
SELECT t.task_id, t.project_id, t.planned_end_date, a.completed_on,
  CAST(a.completed_on - t.planned_end_date AS INTEGER) AS slip_days, CAST(a.completed_on - a.started AS INTEGER) AS actual_days
FROM tasks t JOIN a ON t.task_id = a.task_id WHERE a.completed_on IS NOT NULL
