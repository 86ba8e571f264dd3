SELECT rule, CAST(count(*) AS BIGINT) AS rows, upper(trim(rule)) AS normalized FROM alert_log
WHERE rule IS NULL OR rule NOT IN ('STRUCTURING', 'VELOCITY_SPIKE', 'DORMANT_ACTIVITY', 'RAPID_MOVEMENT') GROUP BY rule
