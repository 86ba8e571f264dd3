WITH k AS (SELECT * FROM alert_log WHERE account_id IS NOT NULL
                AND rule IN ('STRUCTURING', 'VELOCITY_SPIKE', 'DORMANT_ACTIVITY', 'RAPID_MOVEMENT')),
rs AS (SELECT DISTINCT account_id, rule, CASE rule WHEN 'STRUCTURING' THEN 1 WHEN 'VELOCITY_SPIKE' THEN 2 WHEN 'DORMANT_ACTIVITY' THEN 3 WHEN 'RAPID_MOVEMENT' THEN 4 ELSE 5 END AS o FROM k),
agg AS (SELECT account_id, count(*) AS rule_count, string_agg(rule, ', ' ORDER BY o) AS rules FROM rs GROUP BY account_id),
tot AS (SELECT account_id, count(*) AS alert_count, CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_alert_amount
        FROM k GROUP BY account_id)
SELECT agg.account_id, CAST(rule_count AS BIGINT) AS rule_count, rules, CAST(alert_count AS BIGINT) AS alert_count, total_alert_amount
FROM agg JOIN tot ON agg.account_id = tot.account_id WHERE rule_count >= 2
