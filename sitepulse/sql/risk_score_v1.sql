, v1 AS (
  SELECT pr.project_id,
    CASE WHEN pr.actual_delay_days > 90 THEN 25 WHEN pr.actual_delay_days > 60 THEN 20 WHEN pr.actual_delay_days > 30 THEN 15
      WHEN pr.actual_delay_days > 0 THEN 10 ELSE 0 END AS d,
    CASE WHEN a_tasks.total_tasks IS NULL OR a_tasks.total_tasks = 0 OR a_latest.blocked_tasks_count IS NULL THEN 5
      WHEN 100 * a_latest.blocked_tasks_count > 30 * a_tasks.total_tasks THEN 20
      WHEN 100 * a_latest.blocked_tasks_count > 20 * a_tasks.total_tasks THEN 15
      WHEN 100 * a_latest.blocked_tasks_count > 10 * a_tasks.total_tasks THEN 10 ELSE 5 END AS b,
    CASE WHEN a_issues.open_issues > 20 THEN 20 WHEN a_issues.open_issues > 10 THEN 15 WHEN a_issues.open_issues > 5 THEN 10 ELSE 5 END AS o,
    CASE WHEN a_delays.material_delay_count + a_delays.labour_shortage_count > 100 THEN 15
      WHEN a_delays.material_delay_count + a_delays.labour_shortage_count > 50 THEN 10 ELSE 5 END AS m,
    CASE WHEN a_weather.work_stop_days > 100 THEN 10 WHEN a_weather.work_stop_days > 50 THEN 7
      WHEN a_weather.work_stop_days > 20 THEN 5 ELSE 2 END AS w,
    CASE WHEN coalesce(a_latest.velocity_raw, 1) < 0.7 THEN 10 WHEN coalesce(a_latest.velocity_raw, 1) < 0.85 THEN 7
      WHEN coalesce(a_latest.velocity_raw, 1) < 1.0 THEN 5 ELSE 2 END AS v
  FROM pr LEFT JOIN a_tasks USING (project_id) LEFT JOIN a_latest USING (project_id)
  LEFT JOIN a_delays USING (project_id) LEFT JOIN a_issues USING (project_id) LEFT JOIN a_weather USING (project_id)
)
SELECT project_id, CAST((25 * d + 20 * b + 20 * o + 15 * m + 10 * w + 10 * v) / 100.0 AS DECIMAL(10,2)) AS risk_score,
  CASE WHEN 25 * d + 20 * b + 20 * o + 15 * m + 10 * w + 10 * v > 6000 THEN 'High Risk'
    WHEN 25 * d + 20 * b + 20 * o + 15 * m + 10 * w + 10 * v > 3000 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
FROM v1
