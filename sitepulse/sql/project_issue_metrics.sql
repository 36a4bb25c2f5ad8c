SELECT pr.project_id,
  CAST(coalesce(total_issues, 0) AS BIGINT) AS total_issues,
  CAST(coalesce(high_severity_issues, 0) AS BIGINT) AS high_severity_issues,
  CAST(coalesce(open_issues, 0) AS BIGINT) AS open_issues,
  CAST(coalesce(CASE WHEN delay_n > 0 THEN ((2 * delay_sum * 100 + delay_n) // (2 * delay_n)) / 100.0 END, 0) AS DECIMAL(10,2)) AS avg_approval_delay_days,
  CAST(coalesce(ncr_count, 0) AS BIGINT) AS ncr_count,
  CAST(coalesce(rfi_count, 0) AS BIGINT) AS rfi_count,
  CAST(coalesce(safety_count, 0) AS BIGINT) AS safety_count
FROM pr LEFT JOIN a_issues USING (project_id)
