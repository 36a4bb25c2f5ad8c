, deps AS (SELECT DISTINCT * FROM task_dependencies)
, a AS (SELECT project_id, count(*) FILTER (WHERE lower(trim(critical_dependency_flag, ws.chars)) = 'y') AS n
        FROM deps, ws GROUP BY project_id)
SELECT pr.project_id, CAST(coalesce(a.n, 0) AS BIGINT) AS critical_dependencies
FROM pr LEFT JOIN a USING (project_id)
