SELECT project_id, CAST(date_trunc('week', reported_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS issues,
  CAST(count(*) FILTER (WHERE severity_clean = 'High') AS BIGINT) AS high_severity,
  CAST(count(*) FILTER (WHERE type_clean = 'Safety') AS BIGINT) AS safety_issues
FROM iss WHERE reported_date IS NOT NULL GROUP BY ALL
