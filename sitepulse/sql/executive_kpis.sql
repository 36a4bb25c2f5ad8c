, a AS (
  SELECT count(*) AS n, sum(project_value_cr) AS v, sum(score_units) AS su,
    sum(CAST(actual_delay_days AS BIGINT)) AS du, count(actual_delay_days) AS dn,
    count(*) FILTER (WHERE risk_category = 'High Risk') AS h, count(*) FILTER (WHERE risk_category = 'Medium Risk') AS m,
    count(*) FILTER (WHERE risk_category = 'Low Risk') AS l,
    sum(project_value_cr) FILTER (WHERE risk_category = 'High Risk') AS hv
  FROM scored)
SELECT CAST(n AS BIGINT) AS total_projects, CAST(coalesce(v, 0) AS DECIMAL(20,2)) AS total_value_cr,
  CAST(((2 * su + n) // (2 * n)) / 100.0 AS DECIMAL(10,2)) AS avg_risk_score,
  CASE WHEN dn > 0 THEN CAST(sign(du) * ((2 * abs(du) * 100 + dn) // (2 * dn)) / 100.0 AS DECIMAL(10,2)) END AS avg_delay_days,
  CAST(h AS BIGINT) AS high_risk_projects, CAST(m AS BIGINT) AS medium_risk_projects, CAST(l AS BIGINT) AS low_risk_projects,
  CAST(coalesce(hv, 0) AS DECIMAL(20,2)) AS high_risk_value_cr
FROM a
