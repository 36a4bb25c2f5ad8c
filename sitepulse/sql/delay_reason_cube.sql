, names AS (
  SELECT project_id, state, contractor_name, lower(state) AS skey, lower(contractor_name) AS ckey FROM pr),
states AS (SELECT skey, first(state ORDER BY n DESC, state) AS state FROM (
  SELECT skey, state, count(*) AS n FROM names GROUP BY ALL) GROUP BY skey),
firms AS (SELECT ckey, first(contractor_name ORDER BY n DESC, contractor_name) AS contractor_name FROM (
  SELECT ckey, contractor_name, count(*) AS n FROM names GROUP BY ALL) GROUP BY ckey),
cited AS (
  SELECT s.state, f.contractor_name, tk.task_category, ud.reason_code, ud.task_id
  FROM ud LEFT JOIN names n USING (project_id) LEFT JOIN states s USING (skey) LEFT JOIN firms f USING (ckey)
  LEFT JOIN tk ON tk.task_id = ud.task_id WHERE ud.reason_code IS NOT NULL)
SELECT grouping(state) = 0 AS by_state, grouping(contractor_name) = 0 AS by_contractor, grouping(task_category) = 0 AS by_category,
  state, contractor_name, task_category, reason_code, count(*) AS reports, count(DISTINCT task_id) AS approx_tasks
FROM cited GROUP BY CUBE (state, contractor_name, task_category), reason_code
