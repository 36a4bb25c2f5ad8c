SELECT 'projects' AS feed_name, CAST(count(*) AS BIGINT) AS row_count FROM projects
UNION ALL SELECT 'tasks', count(*) FROM tasks
UNION ALL SELECT 'task_progress_updates', count(*) FROM task_progress_updates
UNION ALL SELECT 'issues_ncr_rfi', count(*) FROM issues_ncr_rfi
UNION ALL SELECT 'weather_log', count(*) FROM weather_log
UNION ALL SELECT 'task_dependencies', count(*) FROM task_dependencies
