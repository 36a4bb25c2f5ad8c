, d AS (SELECT *, CASE WHEN contract_duration_days IS NULL OR contract_duration_days = 0 OR actual_delay_days IS NULL THEN NULL
    ELSE sign(actual_delay_days) * sign(contract_duration_days)
      * ((2 * abs(CAST(actual_delay_days AS BIGINT)) * 10000 + abs(contract_duration_days)) // (2 * abs(contract_duration_days))) END AS dp_units
  FROM pr)
SELECT project_type, client_type, CAST(count(*) AS BIGINT) AS projects,
  CASE WHEN count(*) FILTER (WHERE revised_end_date IS NOT NULL AND planned_end_date IS NOT NULL) > 0 THEN
    CAST(((2 * count(*) FILTER (WHERE revised_end_date > planned_end_date) * 10000
      + count(*) FILTER (WHERE revised_end_date IS NOT NULL AND planned_end_date IS NOT NULL))
      // (2 * count(*) FILTER (WHERE revised_end_date IS NOT NULL AND planned_end_date IS NOT NULL))) / 100.0 AS DECIMAL(10,2)) END AS late_share_pct,
  CASE WHEN count(dp_units) > 0 THEN CAST(sign(sum(dp_units)) * ((2 * abs(sum(dp_units)) + count(dp_units)) // (2 * count(dp_units))) / 100.0
    AS DECIMAL(10,2)) END AS avg_delay_percentage,
  median(CAST(actual_delay_days AS DOUBLE)) AS median_delay_days
FROM d GROUP BY project_type, client_type
