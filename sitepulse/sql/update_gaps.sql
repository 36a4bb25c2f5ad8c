, d AS (SELECT DISTINCT task_id, update_date FROM task_progress_updates)
, g AS (SELECT task_id, lag(update_date) OVER (PARTITION BY task_id ORDER BY update_date) AS gap_start,
          update_date AS gap_end FROM d)
SELECT task_id, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days
FROM g WHERE gap_start IS NOT NULL AND gap_end - gap_start > 14
