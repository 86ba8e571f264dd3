WITH r AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL AND amount < 10000),
rep AS (SELECT nameOrig FROM r GROUP BY nameOrig HAVING count(*) > 1)
SELECT step, nameOrig, nameDest, amount, type FROM r WHERE nameOrig IN (SELECT nameOrig FROM rep)
ORDER BY nameOrig, step NULLS LAST
