, d AS (SELECT DISTINCT project_id, date FROM wl WHERE stop_clean = 'Y')
, isl AS (SELECT project_id, date, date - CAST(row_number() OVER (PARTITION BY project_id ORDER BY date) AS INTEGER) AS k FROM d)
, s AS (SELECT project_id, k, count(*) AS len, min(date) AS s0, max(date) AS s1 FROM isl GROUP BY project_id, k)
, best AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY len DESC, s0) AS r FROM s)
SELECT b.project_id, CAST(t.stop_days AS BIGINT) AS stop_days, CAST(b.len AS INTEGER) AS longest_streak,
  b.s0 AS streak_start, b.s1 AS streak_end
FROM best b JOIN (SELECT project_id, count(*) AS stop_days FROM d GROUP BY project_id) t USING (project_id)
WHERE b.r = 1
