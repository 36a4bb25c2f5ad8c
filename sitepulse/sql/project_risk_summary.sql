SELECT project_id, project_name, contractor_name, current_project_status, risk_score, risk_category, actual_delay_days,
  CASE WHEN risk_score > 60 THEN '🔴 HIGH RISK' WHEN risk_score > 30 THEN '🟡 MEDIUM RISK' ELSE '🟢 LOW RISK' END AS risk_indicator
FROM scored ORDER BY risk_score DESC, project_id
