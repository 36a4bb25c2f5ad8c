SELECT risk_category, CAST(count(*) AS BIGINT) AS project_count FROM scored GROUP BY risk_category
