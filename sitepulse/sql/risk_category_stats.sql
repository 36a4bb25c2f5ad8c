SELECT risk_category, CAST(count(*) AS BIGINT) AS project_count, min(risk_score) AS min_risk,
  CAST(((2 * sum(score_units) + count(*) * 10) // (2 * count(*) * 10)) / 10.0 AS DECIMAL(10,1)) AS avg_risk,
  max(risk_score) AS max_risk
FROM scored GROUP BY risk_category ORDER BY avg_risk DESC, risk_category
