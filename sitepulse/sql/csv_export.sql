SELECT 'dim_projects' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM projects
UNION ALL SELECT 'dim_tasks', count(*) FROM tasks
UNION ALL SELECT 'dim_delay_reasons', (SELECT count(DISTINCT reason_code) FROM ud WHERE reason_code IS NOT NULL)
UNION ALL SELECT 'fact_project_metrics', count(*) FROM projects
UNION ALL SELECT 'fact_task_progress', (SELECT count(*) FROM ur)
UNION ALL SELECT 'fact_issues', count(*) FROM issues_ncr_rfi
UNION ALL SELECT 'fact_weather_impact', count(*) FROM weather_log
