SELECT min(risk_score) AS lowest_risk,
  CAST(((2 * sum(score_units) + count(*) * 10) // (2 * count(*) * 10)) / 10.0 AS DECIMAL(10,1)) AS average_risk,
  max(risk_score) AS highest_risk, CAST(max(risk_score) - min(risk_score) AS DECIMAL(10,2)) AS score_range
FROM scored
