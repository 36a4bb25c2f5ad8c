SELECT CAST(count(*) AS BIGINT) AS total_projects, avg(CAST(risk_score AS DOUBLE)) AS average_risk_score,
  min(risk_score) AS lowest_risk, max(risk_score) AS highest_risk
FROM scored
