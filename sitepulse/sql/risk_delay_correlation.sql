, b AS (SELECT CAST(risk_score AS DOUBLE) AS x, CAST(actual_delay_days AS DOUBLE) AS y FROM scored
        WHERE risk_score IS NOT NULL AND actual_delay_days IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
    THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM b
