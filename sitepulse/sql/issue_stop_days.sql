, status AS (
  SELECT issue_id, change_date, arg_max(lower(trim(new_status, ws.chars)) = 'open', change_id) AS open
  FROM issue_status_history, ws WHERE lower(trim(new_status, ws.chars)) IN ('open', 'closed') GROUP BY ALL),
spell AS (
  SELECT issue_id, open, change_date AS first,
    coalesce(lead(change_date) OVER (PARTITION BY issue_id ORDER BY change_date), (SELECT max(change_date) + 1 FROM issue_status_history)) AS next
  FROM status)
SELECT i.issue_id, i.project_id, sum(next - first) AS open_days,
  sum((SELECT count(DISTINCT date) FROM wl WHERE wl.project_id = i.project_id AND stop_clean = 'Y' AND date >= first AND date < next)) AS stop_days
FROM spell JOIN iss i USING (issue_id) WHERE open GROUP BY ALL
