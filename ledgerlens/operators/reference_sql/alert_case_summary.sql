WITH acc AS (
  SELECT account_id, count(*) AS alert_count,
         CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_alert_amount
  FROM alert_log WHERE account_id IS NOT NULL GROUP BY account_id),
rs AS (SELECT DISTINCT account_id, rule, CASE rule WHEN 'STRUCTURING' THEN 1 WHEN 'VELOCITY_SPIKE' THEN 2 WHEN 'DORMANT_ACTIVITY' THEN 3 WHEN 'RAPID_MOVEMENT' THEN 4 ELSE 5 END AS o FROM alert_log WHERE account_id IS NOT NULL AND rule IS NOT NULL),
ra AS (SELECT account_id, string_agg(rule, ', ' ORDER BY o, rule) AS rules FROM rs GROUP BY account_id),
s AS (SELECT * FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
f AS (SELECT nameOrig AS account_id, true AS outgoing, amount, nameDest AS counterparty FROM s WHERE nameOrig IS NOT NULL
      UNION ALL
      SELECT nameDest, false, amount, nameOrig FROM s WHERE nameDest IS NOT NULL),
t AS (SELECT account_id,
             count(*) FILTER (WHERE outgoing) AS payments_sent,
             sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))) FILTER (WHERE outgoing) AS amount_sent,
             count(*) FILTER (WHERE NOT outgoing) AS payments_received,
             sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))) FILTER (WHERE NOT outgoing) AS amount_received,
             count(DISTINCT counterparty) AS counterparties
      FROM f WHERE account_id IN (SELECT account_id FROM acc) GROUP BY account_id)
SELECT acc.account_id, CAST(alert_count AS BIGINT) AS alert_count, total_alert_amount, coalesce(ra.rules, '') AS rules,
       CAST(coalesce(payments_sent, 0) AS BIGINT) AS payments_sent, CAST(coalesce(amount_sent, 0) AS DOUBLE) AS amount_sent,
       CAST(coalesce(payments_received, 0) AS BIGINT) AS payments_received,
       CAST(coalesce(amount_received, 0) AS DOUBLE) AS amount_received,
       CAST(coalesce(counterparties, 0) AS BIGINT) AS counterparties
FROM acc LEFT JOIN ra ON acc.account_id = ra.account_id LEFT JOIN t ON acc.account_id = t.account_id
