SELECT * FROM alert_log WHERE alert_amount BETWEEN (SELECT min(alert_amount) FROM alert_log) AND (SELECT max(alert_amount) FROM alert_log)
