SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, project_id) AS INTEGER) AS rank, project_id, project_name,
  risk_score, risk_category, actual_delay_days, current_project_status
FROM scored ORDER BY risk_score DESC, project_id LIMIT 10
