WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
d AS (SELECT DISTINCT ON (txn_id) nameOrig, step, txn_id, amount FROM s
      WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL),
l AS (SELECT *, lag(step) OVER (PARTITION BY nameOrig ORDER BY step, txn_id) AS previous_step FROM d)
SELECT nameOrig AS account_id, txn_id, step, previous_step, step - previous_step AS idle_gap, amount
FROM l WHERE previous_step IS NOT NULL AND step - previous_step >= 30 AND amount >= 50000
