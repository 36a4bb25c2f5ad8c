, r AS (SELECT CAST(date_trunc('month', update_date) AS DATE) AS month, reason_code, count(*) AS reports FROM ud
        WHERE reason_code IS NOT NULL GROUP BY ALL)
SELECT month, reason_code, CAST(reports AS BIGINT) AS reports,
  CAST(((2 * reports * 10000 + sum(reports) OVER (PARTITION BY month)) // (2 * sum(reports) OVER (PARTITION BY month))) / 100.0
    AS DECIMAL(10,2)) AS share_pct
FROM r
