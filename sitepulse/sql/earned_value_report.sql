, span AS (SELECT max(update_date) AS today FROM task_progress_updates),
months AS (
  SELECT project_id, project_value_cr, CAST(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', today), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM projects, span),
ends AS (SELECT *, least(last_day(month), today) AS day FROM months, span),
weights AS (SELECT *, coalesce(CAST(task_weight_pct AS DOUBLE), 0) AS weight FROM tasks),
total AS (SELECT project_id, sum(weight) AS total FROM weights GROUP BY ALL),
sums AS (
  SELECT e.project_id, e.month,
    sum(weight * CASE WHEN day < planned_start_date THEN 0 WHEN planned_end_date <= planned_start_date THEN 1
      ELSE least(1, (day - planned_start_date) / (planned_end_date - planned_start_date)) END) AS planned,
    sum(weight * coalesce(CAST((SELECT arg_max(struct_pack(p := actual_pct_complete), (update_date, update_id)) FROM task_progress_updates u
      WHERE u.task_id = w.task_id AND u.update_date <= day).p AS DOUBLE), 0) / 100) AS earned
  FROM ends e LEFT JOIN weights w USING (project_id) GROUP BY ALL),
money AS (
  SELECT e.project_id, e.month, CASE WHEN total <> 0 THEN CAST(project_value_cr AS DOUBLE) / total END AS unit, planned, earned
  FROM ends e JOIN sums USING (project_id, month) LEFT JOIN total USING (project_id))
SELECT project_id, month, unit * planned AS planned_value_cr, unit * earned AS earned_value_cr,
  CASE WHEN unit * planned <> 0 THEN earned / planned END AS schedule_index
FROM money
