SELECT pr.project_id,
  CAST(coalesce(work_stop_days, 0) AS BIGINT) AS work_stop_days,
  CAST(coalesce(severe_weather_days, 0) AS BIGINT) AS severe_weather_days,
  CAST(coalesce(CASE WHEN rain_n > 0 THEN ((2 * rain_units + rain_n) // (2 * rain_n)) / 100.0 END, 0) AS DECIMAL(10,2)) AS avg_rainfall
FROM pr LEFT JOIN a_weather USING (project_id)
