, s AS (SELECT project_id, count(rainfall_mm) AS n, avg(CAST(rainfall_mm AS DOUBLE)) AS m,
          stddev_samp(CAST(rainfall_mm AS DOUBLE)) AS sd FROM weather_log WHERE rainfall_mm IS NOT NULL GROUP BY project_id)
SELECT w.weather_id, w.project_id, w.date, w.rainfall_mm, (CAST(w.rainfall_mm AS DOUBLE) - s.m) / s.sd AS z_score
FROM weather_log w JOIN s ON w.project_id = s.project_id
WHERE w.rainfall_mm IS NOT NULL AND s.n >= 2 AND s.sd > 0 AND CAST(w.rainfall_mm AS DOUBLE) > s.m + 3 * s.sd
