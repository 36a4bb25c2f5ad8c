, day AS (
  SELECT p.project_id, CAST(unnest(generate_series(lo - 1, hi, INTERVAL 1 DAY)) AS DATE) AS day, p.planned_end_date
  FROM projects p, (SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT update_date AS d FROM task_progress_updates UNION ALL SELECT date FROM weather_log
    UNION ALL SELECT change_date FROM issue_status_history UNION ALL SELECT revision_date FROM project_end_history))),
state AS (SELECT task_id, project_id, update_date AS since, lead(update_date) OVER (PARTITION BY task_id ORDER BY update_date) AS until, blocked FROM (
  SELECT task_id, update_date, arg_max(project_id, update_id) AS project_id, arg_max(coalesce(status_clean, '') = 'Blocked', update_id) AS blocked
  FROM uc GROUP BY ALL)),
change AS (
  SELECT project_id, since AS day, 1 AS blocked, 0 AS stops, 0 AS opened FROM state WHERE blocked
  UNION ALL SELECT project_id, until, -1, 0, 0 FROM state WHERE blocked AND until IS NOT NULL
  UNION ALL SELECT project_id, date, 0, 1, 0 FROM wl WHERE stop_clean = 'Y'
  UNION ALL SELECT i.project_id, change_date, 0, 0, is_open - coalesce(lag(is_open) OVER (PARTITION BY issue_id ORDER BY change_date), 0) FROM (
    SELECT issue_id, change_date, arg_max(CAST(lower(trim(new_status, ws.chars)) = 'open' AS INT), change_id) AS is_open
    FROM issue_status_history, ws WHERE lower(trim(new_status, ws.chars)) IN ('open', 'closed') GROUP BY ALL)
    JOIN issues_ncr_rfi i USING (issue_id)),
daily AS (SELECT project_id, day, sum(blocked) AS blocked, sum(stops) AS stops, sum(opened) AS opened FROM change GROUP BY ALL),
forecast AS (SELECT project_id, revision_date, arg_max(struct_pack(e := revised_end_date), revision_id) AS f FROM project_end_history GROUP BY ALL),
held AS (
  SELECT d.project_id, d.day, f.f.e - d.planned_end_date AS delay, coalesce(a_tasks.total_tasks, 0) AS total,
    coalesce(sum(blocked) OVER w, 0) AS blocked, coalesce(sum(stops) OVER w, 0) AS stops, coalesce(sum(opened) OVER w, 0) AS opened
  FROM day d LEFT JOIN daily USING (project_id, day) LEFT JOIN a_tasks ON a_tasks.project_id = d.project_id
  ASOF LEFT JOIN forecast f ON f.project_id = d.project_id AND f.revision_date <= d.day
  WINDOW w AS (PARTITION BY d.project_id ORDER BY d.day)),
parts AS (
  SELECT project_id, day, [
    40 * CASE WHEN delay >= 96 THEN 100 WHEN delay >= 66 THEN 75 WHEN delay >= 40 THEN 50 WHEN delay >= 20 THEN 25 ELSE 10 END,
    30 * CASE WHEN total = 0 THEN 5 WHEN 1000 * blocked >= 144 * total THEN 100 WHEN 1000 * blocked >= 126 * total THEN 70
      WHEN 1000 * blocked >= 118 * total THEN 40 WHEN 1000 * blocked >= 90 * total THEN 20 ELSE 5 END,
    20 * CASE WHEN stops >= 80 THEN 100 WHEN stops >= 74 THEN 70 WHEN stops >= 62 THEN 40 WHEN stops >= 54 THEN 20 ELSE 5 END,
    10 * CASE WHEN opened >= 33 THEN 100 WHEN opened >= 30 THEN 70 WHEN opened >= 27 THEN 40 WHEN opened >= 23 THEN 20 ELSE 5 END] AS p
  FROM held),
pairs AS (SELECT *, lag(p) OVER (PARTITION BY project_id ORDER BY day) AS q FROM parts)
SELECT project_id, day AS alert_date, CAST(list_sum(p) / 100.0 AS DECIMAL(10,2)) AS risk_score, CAST(list_sum(q) / 100.0 AS DECIMAL(10,2)) AS previous_score,
  ['delay_days', 'blocked_pct', 'work_stop_days', 'open_issues'][list_position(
    [p[i] - q[i] for i in range(1, 5)], list_max([p[i] - q[i] for i in range(1, 5)]))] AS main_factor
FROM pairs WHERE list_sum(p) >= 6000 AND list_sum(q) < 6000
