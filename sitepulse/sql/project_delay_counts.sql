SELECT pr.project_id,
  CAST(coalesce(material_delay_count, 0) AS BIGINT) AS material_delay_count,
  CAST(coalesce(labour_shortage_count, 0) AS BIGINT) AS labour_shortage_count,
  CAST(coalesce(weather_impact_count, 0) AS BIGINT) AS weather_impact_count,
  CAST(coalesce(approval_pending_count, 0) AS BIGINT) AS approval_pending_count
FROM pr LEFT JOIN a_delays USING (project_id)
