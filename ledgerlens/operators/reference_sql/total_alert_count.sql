SELECT CAST(count(*) AS BIGINT) AS total_alerts FROM alert_log
