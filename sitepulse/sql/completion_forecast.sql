, o AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY update_date, update_id, actual_pct_complete,
          planned_pct_complete NULLS FIRST, status_flag NULLS FIRST, delay_reason_code NULLS FIRST) AS i,
          count(*) OVER (PARTITION BY task_id) AS n
        FROM uc WHERE actual_pct_complete IS NOT NULL)
, fl AS (SELECT f.task_id, f.update_date AS d0, f.actual_pct_complete AS p0, l.update_date AS d1,
           l.actual_pct_complete AS p1, l.status_clean AS s1
         FROM o f JOIN o l ON f.task_id = l.task_id AND f.i = 1 AND l.i = l.n WHERE l.n >= 2)
, r AS (SELECT task_id, d1 AS last_update_date, p1 AS last_pct,
          CASE WHEN d1 <> d0 THEN CAST(p1 - p0 AS DOUBLE) / CAST(d1 - d0 AS DOUBLE) END AS rate_per_day,
          CAST((100 - p1) * 100 AS BIGINT) * (d1 - d0) AS left_days, CAST((p1 - p0) * 100 AS BIGINT) AS done
        FROM fl WHERE p1 < 100 AND coalesce(s1, '') <> 'Completed')
SELECT task_id, last_update_date, last_pct, rate_per_day,
  CASE WHEN rate_per_day > 0 THEN CAST(last_update_date + CAST((left_days + done - 1) // done AS INTEGER) AS DATE) END AS forecast_finish
FROM r
