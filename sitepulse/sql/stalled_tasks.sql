, o AS (SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY task_id) AS n FROM uc
        WINDOW w AS (PARTITION BY task_id ORDER BY update_date, update_id, actual_pct_complete NULLS FIRST,
          planned_pct_complete NULLS FIRST, status_flag NULLS FIRST, delay_reason_code NULLS FIRST, project_id,
          actual_start_date NULLS FIRST, actual_finish_date NULLS FIRST, remarks NULLS FIRST))
, last AS (SELECT * FROM o WHERE i = n)
, brk AS (SELECT o.task_id, max(o.i) AS last_break FROM o JOIN last l ON o.task_id = l.task_id
          WHERE o.actual_pct_complete IS NULL OR l.actual_pct_complete IS NULL
             OR o.actual_pct_complete <> l.actual_pct_complete GROUP BY o.task_id)
, run AS (SELECT l.*, coalesce(b.last_break, 0) AS last_break FROM last l LEFT JOIN brk b ON l.task_id = b.task_id)
, first_of_run AS (SELECT o.task_id, o.update_date AS stalled_since FROM o JOIN run r ON o.task_id = r.task_id
                   AND o.i = r.last_break + 1)
SELECT r.task_id, r.project_id, r.actual_pct_complete AS stalled_pct, f.stalled_since,
  CAST(r.n - r.last_break AS BIGINT) AS reports_in_run, r.update_date AS last_update_date
FROM run r JOIN first_of_run f ON r.task_id = f.task_id
WHERE r.n - r.last_break >= 4 AND r.actual_pct_complete IS NOT NULL AND r.actual_pct_complete < 100
  AND coalesce(r.status_clean, '') <> 'Completed'
