, last_wk AS (SELECT CAST(date_trunc('week', max(update_date)) AS DATE) AS hi FROM task_progress_updates)
, first_wk AS (SELECT project_id, CAST(date_trunc('week', min(update_date)) AS DATE) AS lo FROM task_progress_updates GROUP BY project_id)
, span AS (SELECT pr.project_id, pr.planned_end_date, coalesce(lo, (SELECT hi FROM last_wk)) AS lo FROM pr LEFT JOIN first_wk USING (project_id))
, weeks AS (SELECT project_id, planned_end_date, CAST(w AS DATE) AS week_start
            FROM span, last_wk,
            generate_series(CAST(lo AS TIMESTAMP), CAST(last_wk.hi AS TIMESTAMP), INTERVAL 7 DAY) g(w))
, latest_by_week AS (
  SELECT w.project_id AS wp, w.week_start, u.task_id, u.project_id, u.status_clean,
    row_number() OVER (PARTITION BY w.project_id, w.week_start, u.task_id ORDER BY u.update_date DESC, u.update_id DESC,
      u.actual_pct_complete DESC NULLS LAST, u.planned_pct_complete DESC NULLS LAST, u.status_flag DESC NULLS LAST,
      u.delay_reason_code DESC NULLS LAST, u.project_id DESC) AS rn
  FROM weeks w JOIN (SELECT DISTINCT project_id, task_id FROM uc) pt ON pt.project_id = w.project_id
    JOIN uc u ON u.task_id = pt.task_id AND u.update_date <= w.week_start + 6)
, blocked AS (SELECT wp AS project_id, week_start, count(*) FILTER (WHERE status_clean = 'Blocked' AND project_id = wp) AS b
              FROM latest_by_week WHERE rn = 1 GROUP BY ALL)
, stops AS (SELECT w.project_id, w.week_start, count(x.weather_id) AS s FROM weeks w
            LEFT JOIN wl x ON x.project_id = w.project_id AND x.stop_clean = 'Y' AND x.date <= w.week_start + 6
            GROUP BY ALL)
, changed AS (SELECT i.project_id, h.*, lower(trim(h.new_status, ws.chars)) AS st FROM issue_status_history h JOIN iss i USING (issue_id), ws)
, stood AS (SELECT w.project_id, w.week_start, c.issue_id, last(c.st ORDER BY c.change_date, c.change_id) AS st FROM weeks w
            JOIN changed c ON c.project_id = w.project_id AND c.change_date <= w.week_start + 6 AND c.st IN ('open', 'closed')
            GROUP BY ALL)
, opened AS (SELECT w.project_id, w.week_start, count(st) FILTER (st = 'open') AS o FROM weeks w
             LEFT JOIN stood USING (project_id, week_start) GROUP BY ALL)
, forecast AS (SELECT w.project_id, w.week_start, r.revised_end_date,
                 row_number() OVER (PARTITION BY w.project_id, w.week_start ORDER BY r.revision_date DESC, r.revision_id DESC) AS rn
               FROM weeks w JOIN project_end_history r ON r.project_id = w.project_id AND r.revision_date <= w.week_start + 6)
, inp AS (
  SELECT w.project_id, w.week_start, CAST(f.revised_end_date - w.planned_end_date AS INTEGER) AS actual_delay_days,
    CAST(coalesce(b.b, 0) AS BIGINT) AS blocked_tasks_count,
    CAST(coalesce(a_tasks.total_tasks, 0) AS BIGINT) AS total_tasks, CAST(s.s AS BIGINT) AS work_stop_days,
    CAST(o.o AS BIGINT) AS open_issues
  FROM weeks w LEFT JOIN blocked b USING (project_id, week_start) JOIN stops s USING (project_id, week_start)
  JOIN opened o USING (project_id, week_start) LEFT JOIN a_tasks USING (project_id)
  LEFT JOIN forecast f ON f.project_id = w.project_id AND f.week_start = w.week_start AND f.rn = 1)
, pts AS (
  SELECT inp.*,
    CASE WHEN actual_delay_days >= 96 THEN 100 WHEN actual_delay_days >= 66 THEN 75 WHEN actual_delay_days >= 40 THEN 50
      WHEN actual_delay_days >= 20 THEN 25 ELSE 10 END AS dp,
    CASE WHEN total_tasks = 0 THEN 5
      WHEN 1000 * blocked_tasks_count >= 144 * total_tasks THEN 100 WHEN 1000 * blocked_tasks_count >= 126 * total_tasks THEN 70
      WHEN 1000 * blocked_tasks_count >= 118 * total_tasks THEN 40 WHEN 1000 * blocked_tasks_count >= 90 * total_tasks THEN 20
      ELSE 5 END AS bp,
    CASE WHEN work_stop_days >= 80 THEN 100 WHEN work_stop_days >= 74 THEN 70 WHEN work_stop_days >= 62 THEN 40
      WHEN work_stop_days >= 54 THEN 20 ELSE 5 END AS sp,
    CASE WHEN open_issues >= 33 THEN 100 WHEN open_issues >= 30 THEN 70 WHEN open_issues >= 27 THEN 40
      WHEN open_issues >= 23 THEN 20 ELSE 5 END AS op
  FROM inp)
SELECT project_id, week_start, actual_delay_days, blocked_tasks_count, total_tasks, work_stop_days, open_issues,
  CAST((40 * dp + 30 * bp + 20 * sp + 10 * op) / 100.0 AS DECIMAL(10,2)) AS risk_score,
  CASE WHEN 40 * dp + 30 * bp + 20 * sp + 10 * op >= 6000 THEN 'High Risk'
    WHEN 40 * dp + 30 * bp + 20 * sp + 10 * op >= 3500 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM pts
