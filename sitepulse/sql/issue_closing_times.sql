, hs AS (SELECT h.issue_id, h.change_date, h.change_id, lower(trim(h.new_status, ws.chars)) AS st FROM issue_status_history h, ws)
, ck AS (SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY change_date, change_id) AS i FROM hs WHERE st IN ('open', 'closed'))
, op AS (SELECT issue_id, min(change_date) AS d0, max(i) AS last_open FROM ck WHERE st = 'open' GROUP BY issue_id)
, cl AS (SELECT c.issue_id, min(c.change_date) FILTER (c.i > o.last_open) AS d1, bool_or(c.i < o.last_open) AS reopened
         FROM ck c JOIN op o USING (issue_id) WHERE c.st = 'closed' GROUP BY c.issue_id)
, sp AS (SELECT i.type_clean AS ty, i.severity_clean AS sev, d1 IS NOT NULL AS closed, coalesce(reopened, false) AS reopened,
           coalesce(d1, (SELECT max(change_date) FROM issue_status_history)) - d0 AS days
         FROM op LEFT JOIN cl USING (issue_id) JOIN iss i USING (issue_id))
, ev AS (SELECT ty, sev, days, (SELECT count(*) FROM sp b WHERE b.ty IS NOT DISTINCT FROM a.ty AND b.sev IS NOT DISTINCT FROM a.sev
           AND b.days >= a.days) AS n, count(*) AS d FROM sp a WHERE closed GROUP BY ty, sev, days)
, km AS (SELECT ty, sev, days, product(1 - d / n) OVER (PARTITION BY ty, sev ORDER BY days) AS s FROM ev)
, md AS (SELECT ty, sev, min(days) AS median_days FROM km WHERE s <= 0.5 + 1e-9 GROUP BY ty, sev)
SELECT sp.ty AS issue_type, sp.sev AS severity, count(*) AS issues, count(*) FILTER (closed) AS closed_issues,
  count(*) FILTER (reopened) AS reopened_issues, any_value(md.median_days) AS median_days
FROM sp LEFT JOIN md ON md.ty IS NOT DISTINCT FROM sp.ty AND md.sev IS NOT DISTINCT FROM sp.sev
GROUP BY sp.ty, sp.sev
