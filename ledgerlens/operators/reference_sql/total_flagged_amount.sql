SELECT CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_flagged_amount FROM alert_log
