SELECT u.update_id, u.task_id, u.project_id, u.update_date, u.planned_pct_complete, u.actual_pct_complete,
  u.actual_start_date,
  coalesce(
    CASE WHEN regexp_full_match(trim(u.actual_finish_date, ws.chars), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(trim(u.actual_finish_date, ws.chars), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(u.actual_finish_date, ws.chars), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN CAST(try_strptime(trim(u.actual_finish_date, ws.chars), '%d/%m/%Y') AS DATE) END) AS actual_finish_date,
  CASE lower(trim(u.status_flag, ws.chars)) WHEN 'in progress' THEN 'In Progress' WHEN 'blocked' THEN 'Blocked'
    WHEN 'completed' THEN 'Completed' ELSE nullif(trim(u.status_flag, ws.chars), '') END AS status_flag,
  CASE lower(trim(u.delay_reason_code, ws.chars)) WHEN 'material delay' THEN 'Material Delay'
    WHEN 'labour shortage' THEN 'Labour Shortage' WHEN 'weather impact' THEN 'Weather Impact'
    WHEN 'approval pending' THEN 'Approval Pending' WHEN 'none' THEN 'None'
    ELSE nullif(trim(u.delay_reason_code, ws.chars), '') END AS delay_reason_code,
  nullif(trim(u.remarks, ws.chars), '') AS remarks
FROM task_progress_updates u, ws
