WITH p AS (
  SELECT DISTINCT txn_id, nameOrig, type, CAST(floor((step - 1) / 24.0) AS BIGINT) + 1 AS day, CAST(amount AS DECIMAL(18,2)) AS a
  FROM ledger WHERE type IN ('CASH_IN', 'CASH_OUT') AND nameOrig IS NOT NULL AND step IS NOT NULL AND amount > 0 AND NOT isnan(amount))
SELECT nameOrig AS account_id, day, type, count(*) AS payments, CAST(sum(a) AS DOUBLE) AS total, CAST(max(a) AS DOUBLE) AS largest,
       max(a) < 10000 AS combined
FROM p GROUP BY ALL HAVING sum(a) >= 10000
