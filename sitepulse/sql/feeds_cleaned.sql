-- Cleaned feeds and per-project score inputs, written as plain SQL so that an
-- independent engine can recompute the jobs' results from the raw feeds.
-- Views expected: projects, tasks, task_progress_updates, issues_ncr_rfi,
-- weather_log, task_dependencies. Half-up rounding uses integer arithmetic.
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS chars),
pr AS (
  SELECT p.project_id, p.project_name,
    CASE lower(trim(p.project_type, ws.chars)) WHEN 'residential' THEN 'Residential' WHEN 'commercial' THEN 'Commercial'
      WHEN 'metro' THEN 'Metro' WHEN 'highway' THEN 'Highway' WHEN 'bridge' THEN 'Bridge'
      ELSE nullif(trim(p.project_type, ws.chars), '') END AS project_type,
    CASE lower(trim(p.client_type, ws.chars)) WHEN 'private' THEN 'Private' WHEN 'government' THEN 'Government'
      WHEN 'psu' THEN 'PSU' ELSE nullif(trim(p.client_type, ws.chars), '') END AS client_type,
    trim(p.state, ws.chars) AS state, trim(p.city, ws.chars) AS city,
    trim(p.contractor_name, ws.chars) AS contractor_name, trim(p.consultant_name, ws.chars) AS consultant_name,
    p.start_date, p.planned_end_date, p.revised_end_date, p.contract_duration_days, p.project_value_cr,
    CASE lower(trim(p.current_project_status, ws.chars)) WHEN 'on track' THEN 'On Track' WHEN 'delayed' THEN 'Delayed'
      WHEN 'critical' THEN 'Critical' ELSE nullif(trim(p.current_project_status, ws.chars), '') END AS current_project_status,
    CAST(p.revised_end_date - p.planned_end_date AS INTEGER) AS actual_delay_days,
    CAST(p.revised_end_date - p.start_date AS INTEGER) AS actual_duration_days
  FROM projects p, ws
),
tk AS (
  SELECT t.task_id, t.project_id, t.wbs_level, t.task_name,
    CASE lower(trim(t.task_category, ws.chars)) WHEN 'civil' THEN 'Civil' WHEN 'structural' THEN 'Structural'
      WHEN 'electrical' THEN 'Electrical' WHEN 'plumbing' THEN 'Plumbing' WHEN 'finishing' THEN 'Finishing'
      ELSE nullif(trim(t.task_category, ws.chars), '') END AS task_category,
    t.planned_start_date, t.planned_end_date, t.planned_duration_days, t.task_weight_pct,
    upper(nullif(trim(t.critical_flag, ws.chars), '')) AS critical_flag, t.baseline_sequence_no
  FROM tasks t, ws
),
ur AS (SELECT DISTINCT * FROM task_progress_updates),
uc AS (
  SELECT u.*,
    CASE lower(trim(u.status_flag, ws.chars)) WHEN 'in progress' THEN 'In Progress' WHEN 'blocked' THEN 'Blocked'
      WHEN 'completed' THEN 'Completed' ELSE nullif(trim(u.status_flag, ws.chars), '') END AS status_clean,
    CASE lower(trim(u.delay_reason_code, ws.chars)) WHEN 'material delay' THEN 'Material Delay'
      WHEN 'labour shortage' THEN 'Labour Shortage' WHEN 'weather impact' THEN 'Weather Impact'
      WHEN 'approval pending' THEN 'Approval Pending' WHEN 'none' THEN 'None'
      ELSE nullif(trim(u.delay_reason_code, ws.chars), '') END AS reason_clean
  FROM ur u, ws
),
ud AS (SELECT *, CASE WHEN reason_clean = 'None' THEN NULL ELSE reason_clean END AS reason_code FROM uc),
lt AS (
  SELECT * FROM (
    SELECT ud.*, row_number() OVER (PARTITION BY task_id ORDER BY update_date DESC, update_id DESC,
      actual_pct_complete DESC NULLS LAST, planned_pct_complete DESC NULLS LAST,
      status_flag DESC NULLS LAST, delay_reason_code DESC NULLS LAST, project_id DESC) AS rn
    FROM ud) x WHERE rn = 1
),
iss AS (
  SELECT i.*,
    CASE lower(trim(i.issue_type, ws.chars)) WHEN 'ncr' THEN 'NCR' WHEN 'rfi' THEN 'RFI' WHEN 'safety' THEN 'Safety'
      ELSE nullif(trim(i.issue_type, ws.chars), '') END AS type_clean,
    CASE lower(trim(i.severity, ws.chars)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High'
      ELSE nullif(trim(i.severity, ws.chars), '') END AS severity_clean,
    CASE lower(trim(i.issue_status, ws.chars)) WHEN 'open' THEN 'Open' WHEN 'closed' THEN 'Closed'
      ELSE nullif(trim(i.issue_status, ws.chars), '') END AS status_clean
  FROM issues_ncr_rfi i, ws
),
wl AS (
  SELECT w.*,
    CASE lower(trim(w.weather_severity, ws.chars)) WHEN 'normal' THEN 'Normal' WHEN 'moderate' THEN 'Moderate'
      WHEN 'severe' THEN 'Severe' ELSE nullif(trim(w.weather_severity, ws.chars), '') END AS severity_clean,
    CASE lower(trim(w.work_stop_flag, ws.chars)) WHEN 'y' THEN 'Y' WHEN 'n' THEN 'N'
      ELSE nullif(trim(w.work_stop_flag, ws.chars), '') END AS stop_clean
  FROM weather_log w, ws
),
a_tasks AS (
  SELECT project_id, count(*) AS total_tasks, count(*) FILTER (WHERE critical_flag = 'Y') AS critical_tasks_count
  FROM tk GROUP BY project_id
),
a_latest AS (
  SELECT project_id,
    sum(CAST(actual_pct_complete * 100 AS BIGINT)) AS actual_units, count(actual_pct_complete) AS actual_n,
    avg(CASE WHEN planned_pct_complete > 0 AND actual_pct_complete IS NOT NULL
        THEN CAST(actual_pct_complete AS DOUBLE) / CAST(planned_pct_complete AS DOUBLE) END) AS velocity_raw,
    count(*) FILTER (WHERE status_clean = 'Blocked') AS blocked_tasks_count,
    count(*) FILTER (WHERE status_clean = 'Completed') AS completed_tasks_count,
    count(*) FILTER (WHERE status_clean = 'In Progress') AS in_progress_tasks_count
  FROM lt GROUP BY project_id
),
a_delays AS (
  SELECT project_id,
    count(*) FILTER (WHERE reason_clean = 'Material Delay') AS material_delay_count,
    count(*) FILTER (WHERE reason_clean = 'Labour Shortage') AS labour_shortage_count,
    count(*) FILTER (WHERE reason_clean = 'Weather Impact') AS weather_impact_count,
    count(*) FILTER (WHERE reason_clean = 'Approval Pending') AS approval_pending_count
  FROM ud GROUP BY project_id
),
a_issues AS (
  SELECT project_id, count(*) AS total_issues,
    count(*) FILTER (WHERE severity_clean = 'High') AS high_severity_issues,
    count(*) FILTER (WHERE status_clean = 'Open') AS open_issues,
    sum(CAST(approval_delay_days AS BIGINT)) AS delay_sum, count(approval_delay_days) AS delay_n,
    count(*) FILTER (WHERE type_clean = 'NCR') AS ncr_count,
    count(*) FILTER (WHERE type_clean = 'RFI') AS rfi_count,
    count(*) FILTER (WHERE type_clean = 'Safety') AS safety_count
  FROM iss GROUP BY project_id
),
a_weather AS (
  SELECT project_id,
    count(*) FILTER (WHERE stop_clean = 'Y') AS work_stop_days,
    count(*) FILTER (WHERE severity_clean = 'Severe') AS severe_weather_days,
    sum(CAST(rainfall_mm * 100 AS BIGINT)) AS rain_units, count(rainfall_mm) AS rain_n
  FROM wl GROUP BY project_id
),
inputs AS (
  SELECT pr.*,
    CAST(coalesce(a_tasks.total_tasks, 0) AS BIGINT) AS total_tasks,
    CAST(coalesce(a_latest.blocked_tasks_count, 0) AS BIGINT) AS blocked_tasks_count,
    CAST(coalesce(a_weather.work_stop_days, 0) AS BIGINT) AS work_stop_days,
    CAST(coalesce(a_issues.open_issues, 0) AS BIGINT) AS open_issues
  FROM pr
  LEFT JOIN a_tasks USING (project_id) LEFT JOIN a_latest USING (project_id)
  LEFT JOIN a_weather USING (project_id) LEFT JOIN a_issues USING (project_id)
),
points AS (
  SELECT inputs.*,
    CASE WHEN actual_delay_days >= 96 THEN 100 WHEN actual_delay_days >= 66 THEN 75 WHEN actual_delay_days >= 40 THEN 50
      WHEN actual_delay_days >= 20 THEN 25 ELSE 10 END AS delay_points,
    CASE WHEN total_tasks = 0 THEN 5
      WHEN 1000 * blocked_tasks_count >= 144 * total_tasks THEN 100 WHEN 1000 * blocked_tasks_count >= 126 * total_tasks THEN 70
      WHEN 1000 * blocked_tasks_count >= 118 * total_tasks THEN 40 WHEN 1000 * blocked_tasks_count >= 90 * total_tasks THEN 20
      ELSE 5 END AS blocked_points,
    CASE WHEN work_stop_days >= 80 THEN 100 WHEN work_stop_days >= 74 THEN 70 WHEN work_stop_days >= 62 THEN 40
      WHEN work_stop_days >= 54 THEN 20 ELSE 5 END AS stop_points,
    CASE WHEN open_issues >= 33 THEN 100 WHEN open_issues >= 30 THEN 70 WHEN open_issues >= 27 THEN 40
      WHEN open_issues >= 23 THEN 20 ELSE 5 END AS open_points
  FROM inputs
),
scored AS (
  SELECT points.*,
    CAST((40 * delay_points + 30 * blocked_points + 20 * stop_points + 10 * open_points) / 100.0 AS DECIMAL(10,2)) AS risk_score,
    CASE WHEN 40 * delay_points + 30 * blocked_points + 20 * stop_points + 10 * open_points >= 6000 THEN 'High Risk'
      WHEN 40 * delay_points + 30 * blocked_points + 20 * stop_points + 10 * open_points >= 3500 THEN 'Medium Risk'
      ELSE 'Low Risk' END AS risk_category,
    40 * delay_points + 30 * blocked_points + 20 * stop_points + 10 * open_points AS score_units
  FROM points
)
