SELECT * FROM (SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, CAST(count(amount) AS BIGINT) AS tx_count,
       first(amount ORDER BY step, txn_id) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL) AS first_amount,
       avg(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) AS avg_balance,
       max(step) - min(step) AS step_span
FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL GROUP BY nameOrig) a WHERE step_span > 100 AND tx_count <= 2
