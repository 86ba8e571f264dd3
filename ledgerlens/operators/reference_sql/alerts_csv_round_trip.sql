SELECT * FROM alert_log
