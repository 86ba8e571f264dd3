SELECT rule, CAST(count(account_id) AS BIGINT) AS alert_count FROM alert_log
WHERE rule IS NOT NULL GROUP BY rule ORDER BY alert_count DESC, rule
