, k AS (SELECT *, lower(consultant_name) AS gkey FROM scored)
, sp AS (SELECT gkey, consultant_name AS spelling, count(*) AS n FROM k GROUP BY ALL)
, best AS (SELECT gkey, arg_min(spelling, (-n, spelling)) AS consultant_name FROM sp GROUP BY gkey)
, g AS (
  SELECT gkey, count(*) AS total_projects,
    sum(CAST(actual_delay_days AS BIGINT)) AS du, count(actual_delay_days) AS dn,
    sum(score_units) AS su, count(*) AS sn,
    count(*) FILTER (WHERE risk_category = 'High Risk') AS high_risk_projects
  FROM k GROUP BY gkey)
SELECT best.consultant_name, CAST(total_projects AS BIGINT) AS total_projects,
  CASE WHEN dn > 0 THEN CAST(sign(du) * ((2 * abs(du) * 10 + dn) // (2 * dn)) / 10.0 AS DECIMAL(10,1)) END AS avg_delay_days,
  CAST(((2 * su + sn * 10) // (2 * sn * 10)) / 10.0 AS DECIMAL(10,1)) AS avg_risk_score,
  CAST(high_risk_projects AS BIGINT) AS high_risk_projects
FROM g JOIN best ON g.gkey IS NOT DISTINCT FROM best.gkey
ORDER BY avg_risk_score DESC NULLS LAST, consultant_name NULLS LAST
