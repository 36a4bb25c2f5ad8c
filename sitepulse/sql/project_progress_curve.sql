, r AS (SELECT *, CAST(date_trunc('week', update_date) AS DATE) AS wk FROM ur)
, span AS (SELECT project_id, min(wk) AS lo, max(wk) AS hi FROM r GROUP BY project_id)
, weeks AS (SELECT project_id, CAST(w AS DATE) AS week_start FROM span,
            generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY) g(w))
, state_at_week AS (
  SELECT w.project_id, w.week_start, r.task_id, r.planned_pct_complete, r.actual_pct_complete,
    row_number() OVER (PARTITION BY w.project_id, w.week_start, r.task_id ORDER BY r.update_date DESC, r.update_id DESC,
      r.actual_pct_complete DESC NULLS LAST, r.planned_pct_complete DESC NULLS LAST,
      r.status_flag DESC NULLS LAST, r.delay_reason_code DESC NULLS LAST) AS rn
  FROM weeks w JOIN r ON r.project_id = w.project_id AND r.update_date <= w.week_start + 6)
, a AS (SELECT project_id, week_start, count(*) AS n,
          sum(CAST(planned_pct_complete * 100 AS BIGINT)) AS pu, count(planned_pct_complete) AS pn,
          sum(CAST(actual_pct_complete * 100 AS BIGINT)) AS au, count(actual_pct_complete) AS an
        FROM state_at_week WHERE rn = 1 GROUP BY ALL)
SELECT project_id, week_start, CAST(n AS BIGINT) AS tasks_reporting,
  CASE WHEN pn > 0 THEN CAST(((2 * pu + pn) // (2 * pn)) / 100.0 AS DECIMAL(10,2)) END AS avg_planned_pct,
  CASE WHEN an > 0 THEN CAST(((2 * au + an) // (2 * an)) / 100.0 AS DECIMAL(10,2)) END AS avg_actual_pct
FROM a
