SELECT project_id, risk_score, risk_category FROM scored
