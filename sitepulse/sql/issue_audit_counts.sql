SELECT CAST(count(*) AS BIGINT) AS total_issues, CAST(count(*) FILTER (WHERE status_clean = 'Open') AS BIGINT) AS open_issues,
  CAST(count(*) FILTER (WHERE severity_clean = 'High') AS BIGINT) AS high_severity
FROM iss
