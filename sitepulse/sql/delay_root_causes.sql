, r AS (SELECT reason_code, count(*) AS updates, count(DISTINCT task_id) AS tasks FROM ud
        WHERE reason_code IS NOT NULL GROUP BY reason_code)
SELECT reason_code,
  CASE reason_code WHEN 'Material Delay' THEN 'Supply Chain' WHEN 'Labour Shortage' THEN 'Resource'
    WHEN 'Weather Impact' THEN 'External' WHEN 'Approval Pending' THEN 'Administrative' ELSE 'Other' END AS reason_category,
  CAST(updates AS BIGINT) AS updates, CAST(tasks AS BIGINT) AS tasks,
  CAST(((2 * updates * 10000 + sum(updates) OVER ()) // (2 * sum(updates) OVER ())) / 100.0 AS DECIMAL(10,2)) AS share_pct
FROM r
