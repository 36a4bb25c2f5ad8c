, dated AS (
  SELECT *, reported_date - lag(reported_date) OVER (PARTITION BY project_id ORDER BY reported_date, issue_id) AS gap
  FROM iss WHERE reported_date IS NOT NULL),
run AS (SELECT *, count(*) FILTER (WHERE gap > 7) OVER (PARTITION BY project_id ORDER BY reported_date, issue_id) AS number FROM dated)
SELECT project_id, min(reported_date) AS burst_start, max(reported_date) AS burst_end, count(*) AS issues,
  count(*) FILTER (WHERE severity_clean = 'High') AS high_severity, count(*) FILTER (WHERE type_clean = 'Safety') AS safety_issues
FROM run GROUP BY project_id, number HAVING count(*) >= 3
