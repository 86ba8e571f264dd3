WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
r AS (SELECT nameOrig, CAST(floor(step / 1.0) AS BIGINT) AS bucket, step, amount
      FROM s WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount BETWEEN 9000 AND 10000),
g AS (SELECT nameOrig, bucket, count(*) AS c, sum(CAST(amount AS DECIMAL(18,2))) AS t, list(step ORDER BY step) AS steps
      FROM r GROUP BY 1, 2)
SELECT nameOrig, bucket, CAST(c AS BIGINT) AS transaction_count, CAST(t AS DOUBLE) AS total_amount, steps,
       'STRUCTURING' AS rule
FROM g WHERE c >= 2
