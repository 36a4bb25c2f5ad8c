, m AS (SELECT project_id, CAST(date_trunc('month', reported_date) AS DATE) AS month, count(*) AS n,
          count(*) FILTER (WHERE status_clean = 'Open') AS o FROM iss WHERE reported_date IS NOT NULL GROUP BY ALL)
SELECT project_id, month, CAST(n AS BIGINT) AS issues_in_month,
  CAST(sum(n) OVER (PARTITION BY project_id ORDER BY month) AS BIGINT) AS cumulative_issues,
  CAST(sum(o) OVER (PARTITION BY project_id ORDER BY month) AS BIGINT) AS cumulative_open
FROM m
