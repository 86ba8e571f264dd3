SELECT CAST(count(*) AS BIGINT) AS total_alerts,
       CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_flagged_amount,
       CAST(count(DISTINCT rule) AS BIGINT) AS active_rules
FROM alert_log
