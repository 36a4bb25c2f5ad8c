, c AS (
  SELECT 'projects' AS table_name, 'project_id' AS column_name, 'null_key' AS "check", count(*) FILTER (WHERE project_id IS NULL) AS violations FROM projects
  UNION ALL SELECT 'projects', 'project_id', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM projects WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1)
  UNION ALL SELECT 'projects', 'project_name', 'too_long', count(*) FILTER (WHERE length(project_name) > 200) FROM projects
  UNION ALL SELECT 'projects', 'contractor_name', 'too_long', count(*) FILTER (WHERE length(contractor_name) > 200) FROM projects
  UNION ALL SELECT 'projects', 'consultant_name', 'too_long', count(*) FILTER (WHERE length(consultant_name) > 200) FROM projects
  UNION ALL SELECT 'projects', 'state', 'too_long', count(*) FILTER (WHERE length(state) > 100) FROM projects
  UNION ALL SELECT 'projects', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM projects
  UNION ALL SELECT 'projects', 'project_type', 'too_long', count(*) FILTER (WHERE length(project_type) > 50) FROM projects
  UNION ALL SELECT 'projects', 'client_type', 'too_long', count(*) FILTER (WHERE length(client_type) > 50) FROM projects
  UNION ALL SELECT 'projects', 'current_project_status', 'too_long', count(*) FILTER (WHERE length(current_project_status) > 50) FROM projects
  UNION ALL SELECT 'tasks', 'task_id', 'null_key', count(*) FILTER (WHERE task_id IS NULL) FROM tasks
  UNION ALL SELECT 'tasks', 'task_id', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1)
  UNION ALL SELECT 'tasks', 'task_name', 'too_long', count(*) FILTER (WHERE length(task_name) > 200) FROM tasks
  UNION ALL SELECT 'tasks', 'task_category', 'too_long', count(*) FILTER (WHERE length(task_category) > 100) FROM tasks
  UNION ALL SELECT 'tasks', 'critical_flag', 'too_long', count(*) FILTER (WHERE length(critical_flag) > 1) FROM tasks
  UNION ALL SELECT 'task_progress_updates', 'update_id', 'null_key', count(*) FILTER (WHERE update_id IS NULL) FROM task_progress_updates
  UNION ALL SELECT 'task_progress_updates', 'update_id', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM task_progress_updates WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(*) > 1)
  UNION ALL SELECT 'task_progress_updates', 'delay_reason_code', 'too_long', count(*) FILTER (WHERE length(delay_reason_code) > 100) FROM task_progress_updates
  UNION ALL SELECT 'task_progress_updates', 'status_flag', 'too_long', count(*) FILTER (WHERE length(status_flag) > 50) FROM task_progress_updates
  UNION ALL SELECT 'issues_ncr_rfi', 'issue_id', 'null_key', count(*) FILTER (WHERE issue_id IS NULL) FROM issues_ncr_rfi
  UNION ALL SELECT 'issues_ncr_rfi', 'issue_id', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM issues_ncr_rfi WHERE issue_id IS NOT NULL GROUP BY issue_id HAVING count(*) > 1)
  UNION ALL SELECT 'issues_ncr_rfi', 'issue_type', 'too_long', count(*) FILTER (WHERE length(issue_type) > 50) FROM issues_ncr_rfi
  UNION ALL SELECT 'issues_ncr_rfi', 'severity', 'too_long', count(*) FILTER (WHERE length(severity) > 50) FROM issues_ncr_rfi
  UNION ALL SELECT 'issues_ncr_rfi', 'issue_status', 'too_long', count(*) FILTER (WHERE length(issue_status) > 50) FROM issues_ncr_rfi
  UNION ALL SELECT 'weather_log', 'weather_id', 'null_key', count(*) FILTER (WHERE weather_id IS NULL) FROM weather_log
  UNION ALL SELECT 'weather_log', 'weather_id', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM weather_log WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING count(*) > 1)
  UNION ALL SELECT 'weather_log', 'weather_severity', 'too_long', count(*) FILTER (WHERE length(weather_severity) > 50) FROM weather_log
  UNION ALL SELECT 'weather_log', 'work_stop_flag', 'too_long', count(*) FILTER (WHERE length(work_stop_flag) > 1) FROM weather_log)
SELECT table_name, column_name, "check", CAST(violations AS BIGINT) AS violations FROM c WHERE violations > 0
