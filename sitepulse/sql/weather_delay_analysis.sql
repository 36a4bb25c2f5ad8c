, w AS (
  SELECT project_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS logged_days,
    count(*) FILTER (WHERE stop_clean = 'Y') AS stopped_days, count(*) FILTER (WHERE rainfall_mm > 100) AS heavy_rain_days,
    count(*) FILTER (WHERE temperature_c > 40 OR temperature_c < 5) AS extreme_temp_days
  FROM wl GROUP BY ALL)
, p AS (SELECT project_id, CAST(date_trunc('month', update_date) AS DATE) AS month, count(*) AS weather_impact_updates
        FROM ud WHERE reason_clean = 'Weather Impact' GROUP BY ALL)
SELECT coalesce(w.project_id, p.project_id) AS project_id, coalesce(w.month, p.month) AS month,
  CAST(coalesce(logged_days, 0) AS BIGINT) AS logged_days, CAST(coalesce(stopped_days, 0) AS BIGINT) AS stopped_days,
  CAST(coalesce(heavy_rain_days, 0) AS BIGINT) AS heavy_rain_days, CAST(coalesce(extreme_temp_days, 0) AS BIGINT) AS extreme_temp_days,
  CAST(coalesce(weather_impact_updates, 0) AS BIGINT) AS weather_impact_updates
FROM w FULL OUTER JOIN p ON w.project_id = p.project_id AND w.month = p.month
