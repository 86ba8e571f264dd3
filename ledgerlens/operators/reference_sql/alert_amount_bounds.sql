SELECT CAST(trunc(min(alert_amount)) AS BIGINT) AS min_amount, CAST(trunc(max(alert_amount)) AS BIGINT) AS max_amount FROM alert_log
