SELECT CAST(count(DISTINCT rule) AS BIGINT) AS active_rules FROM alert_log
