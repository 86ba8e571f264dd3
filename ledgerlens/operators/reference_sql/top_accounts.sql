WITH acc AS (
  SELECT account_id, CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_alert_amount,
         CAST(count(rule) AS BIGINT) AS alert_count
  FROM alert_log WHERE account_id IS NOT NULL GROUP BY account_id),
rs AS (SELECT DISTINCT account_id, rule, CASE rule WHEN 'STRUCTURING' THEN 1 WHEN 'VELOCITY_SPIKE' THEN 2 WHEN 'DORMANT_ACTIVITY' THEN 3 WHEN 'RAPID_MOVEMENT' THEN 4 ELSE 5 END AS o FROM alert_log WHERE account_id IS NOT NULL AND rule IS NOT NULL),
agg AS (SELECT account_id, string_agg(rule, ', ' ORDER BY o, rule) AS rules FROM rs GROUP BY account_id)
SELECT acc.account_id, total_alert_amount, alert_count, coalesce(agg.rules, '') AS rules_triggered
FROM acc LEFT JOIN agg ON acc.account_id = agg.account_id
ORDER BY total_alert_amount DESC, acc.account_id LIMIT 10
