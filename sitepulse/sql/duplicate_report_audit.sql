, c AS (SELECT *, count(*) AS copies FROM task_progress_updates GROUP BY ALL)
, rep AS (SELECT project_id, sum(copies - 1) AS repeated_rows FROM c GROUP BY project_id)
, sd AS (SELECT project_id, count(*) AS same_day_reports FROM (
          SELECT project_id, task_id, update_date FROM c GROUP BY project_id, task_id, update_date
          HAVING count(DISTINCT update_id) >= 2) x GROUP BY project_id)
, ci AS (SELECT project_id, count(*) AS conflicting_ids FROM (
          SELECT project_id, update_id FROM c GROUP BY project_id, update_id HAVING count(*) >= 2) x GROUP BY project_id)
, j AS (SELECT coalesce(rep.project_id, sd.project_id, ci.project_id) AS project_id,
          CAST(coalesce(repeated_rows, 0) AS BIGINT) AS repeated_rows, CAST(coalesce(same_day_reports, 0) AS BIGINT) AS same_day_reports,
          CAST(coalesce(conflicting_ids, 0) AS BIGINT) AS conflicting_ids
        FROM rep FULL OUTER JOIN sd ON rep.project_id = sd.project_id
        FULL OUTER JOIN ci ON coalesce(rep.project_id, sd.project_id) = ci.project_id)
SELECT * FROM j WHERE repeated_rows > 0 OR same_day_reports > 0 OR conflicting_ids > 0
