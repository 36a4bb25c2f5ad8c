, k AS (SELECT *, lower(state) AS skey, lower(city) AS ckey FROM scored)
, cs_s AS (SELECT skey, ckey, arg_min(state, (-n, state)) AS state FROM (SELECT skey, ckey, state, count(*) AS n FROM k GROUP BY ALL) GROUP BY skey, ckey)
, cs_c AS (SELECT skey, ckey, arg_min(city, (-n, city)) AS city FROM (SELECT skey, ckey, city, count(*) AS n FROM k GROUP BY ALL) GROUP BY skey, ckey)
, ss AS (SELECT skey, arg_min(state, (-n, state)) AS state FROM (SELECT skey, state, count(*) AS n FROM k GROUP BY ALL) GROUP BY skey)
, g AS (SELECT skey, ckey, grouping(skey, ckey) AS gid, count(*) AS total_projects,
          count(*) FILTER (WHERE risk_category = 'High Risk') AS high_risk_projects, sum(score_units) AS su, count(*) AS sn,
          sum(project_value_cr) AS v
        FROM k GROUP BY ROLLUP (skey, ckey))
SELECT CASE g.gid WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
  CASE g.gid WHEN 0 THEN cs_s.state WHEN 1 THEN ss.state END AS state,
  CASE g.gid WHEN 0 THEN cs_c.city END AS city,
  CAST(total_projects AS BIGINT) AS total_projects, CAST(high_risk_projects AS BIGINT) AS high_risk_projects,
  CAST(((2 * su + sn * 10) // (2 * sn * 10)) / 10.0 AS DECIMAL(10,1)) AS avg_risk_score,
  CAST(coalesce(v, 0) AS DECIMAL(20,2)) AS total_value_cr
FROM g
LEFT JOIN cs_s ON g.gid = 0 AND g.skey IS NOT DISTINCT FROM cs_s.skey AND g.ckey IS NOT DISTINCT FROM cs_s.ckey
LEFT JOIN cs_c ON g.gid = 0 AND g.skey IS NOT DISTINCT FROM cs_c.skey AND g.ckey IS NOT DISTINCT FROM cs_c.ckey
LEFT JOIN ss ON g.gid = 1 AND g.skey IS NOT DISTINCT FROM ss.skey
