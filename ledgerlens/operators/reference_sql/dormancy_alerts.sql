WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
p AS (
  SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(amount) AS c,
         first(amount ORDER BY step, txn_id) FILTER (WHERE amount IS NOT NULL) AS first_amount
  FROM s WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig)
SELECT nameOrig AS account_id, 'DORMANT_ACTIVITY' AS rule, first_amount AS alert_amount,
       'Account dormant for ' || (last_step - first_step) || ' hours then reactivated with $' || regexp_replace(CAST(CAST(first_amount AS DECIMAL(30,2)) AS VARCHAR), '0$', '') AS alert_details,
       CAST(c AS BIGINT) AS transaction_count
FROM p WHERE last_step - first_step >= 30 AND first_amount >= 50000
