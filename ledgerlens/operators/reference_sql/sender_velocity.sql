SELECT nameOrig, CAST(count(amount) AS BIGINT) AS total_tx,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_amount,
       CAST(count(DISTINCT step) AS BIGINT) AS steps_active,
       CASE WHEN count(DISTINCT step) = 0 THEN NULL ELSE CAST(count(amount) AS DOUBLE) / count(DISTINCT step) END AS avg_tx_per_step
FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL GROUP BY nameOrig
