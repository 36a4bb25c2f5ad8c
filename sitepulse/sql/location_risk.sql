, k AS (SELECT *, lower(state) AS skey, lower(city) AS ckey FROM scored)
, ss AS (SELECT skey, ckey, state AS spelling, count(*) AS n FROM k GROUP BY ALL)
, cs AS (SELECT skey, ckey, city AS spelling, count(*) AS n FROM k GROUP BY ALL)
, bs AS (SELECT skey, ckey, arg_min(spelling, (-n, spelling)) AS state FROM ss GROUP BY skey, ckey)
, bc AS (SELECT skey, ckey, arg_min(spelling, (-n, spelling)) AS city FROM cs GROUP BY skey, ckey)
, g AS (
  SELECT skey, ckey, count(*) AS total_projects, sum(score_units) AS su, count(*) AS sn,
    sum(CAST(actual_delay_days AS BIGINT)) AS du, count(actual_delay_days) AS dn,
    count(*) FILTER (WHERE risk_category = 'High Risk') AS high_risk_projects
  FROM k GROUP BY skey, ckey)
SELECT bs.state, bc.city, CAST(total_projects AS BIGINT) AS total_projects,
  CAST(((2 * su + sn * 10) // (2 * sn * 10)) / 10.0 AS DECIMAL(10,1)) AS avg_risk_score,
  CASE WHEN dn > 0 THEN CAST(sign(du) * ((2 * abs(du) * 10 + dn) // (2 * dn)) / 10.0 AS DECIMAL(10,1)) END AS avg_delay_days,
  CAST(high_risk_projects AS BIGINT) AS high_risk_projects
FROM g JOIN bs ON g.skey IS NOT DISTINCT FROM bs.skey AND g.ckey IS NOT DISTINCT FROM bs.ckey
  JOIN bc ON g.skey IS NOT DISTINCT FROM bc.skey AND g.ckey IS NOT DISTINCT FROM bc.ckey
ORDER BY avg_risk_score DESC NULLS LAST, state NULLS LAST, city NULLS LAST
