, v AS (
  SELECT project_id, CAST(actual_delay_days AS DOUBLE) AS d,
    CASE WHEN total_tasks > 0 THEN CAST(blocked_tasks_count AS DOUBLE) * 100.0 / total_tasks END AS b,
    CAST(work_stop_days AS DOUBLE) AS s, CAST(open_issues AS DOUBLE) AS o FROM inputs)
, q AS (SELECT
    quantile_cont(d, 0.75) AS d75, quantile_cont(d, 0.5) AS d50, quantile_cont(d, 0.25) AS d25, quantile_cont(d, 0.1) AS d10,
    quantile_cont(b, 0.75) AS b75, quantile_cont(b, 0.5) AS b50, quantile_cont(b, 0.25) AS b25, quantile_cont(b, 0.1) AS b10,
    quantile_cont(s, 0.75) AS s75, quantile_cont(s, 0.5) AS s50, quantile_cont(s, 0.25) AS s25, quantile_cont(s, 0.1) AS s10,
    quantile_cont(o, 0.75) AS o75, quantile_cont(o, 0.5) AS o50, quantile_cont(o, 0.25) AS o25, quantile_cont(o, 0.1) AS o10
  FROM v)
, p AS (SELECT v.project_id,
    CASE WHEN d >= d75 THEN 100 WHEN d >= d50 THEN 75 WHEN d >= d25 THEN 50 WHEN d >= d10 THEN 25 ELSE 10 END AS dp,
    CASE WHEN b >= b75 THEN 100 WHEN b >= b50 THEN 70 WHEN b >= b25 THEN 40 WHEN b >= b10 THEN 20 ELSE 5 END AS bp,
    CASE WHEN s >= s75 THEN 100 WHEN s >= s50 THEN 70 WHEN s >= s25 THEN 40 WHEN s >= s10 THEN 20 ELSE 5 END AS sp,
    CASE WHEN o >= o75 THEN 100 WHEN o >= o50 THEN 70 WHEN o >= o25 THEN 40 WHEN o >= o10 THEN 20 ELSE 5 END AS op
  FROM v, q)
SELECT project_id, CAST((40 * dp + 30 * bp + 20 * sp + 10 * op) / 100.0 AS DECIMAL(10,2)) AS risk_score,
  CASE WHEN 40 * dp + 30 * bp + 20 * sp + 10 * op >= 6000 THEN 'High Risk'
    WHEN 40 * dp + 30 * bp + 20 * sp + 10 * op >= 3500 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM p
