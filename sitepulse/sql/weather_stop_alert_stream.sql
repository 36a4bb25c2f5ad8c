, d AS (SELECT DISTINCT project_id, date FROM wl WHERE stop_clean = 'Y')
SELECT a.project_id, a.date AS alert_date, CAST(count(*) AS BIGINT) AS stops_in_window
FROM d a JOIN d b ON a.project_id = b.project_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.project_id, a.date HAVING count(*) >= 3
