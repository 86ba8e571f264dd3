WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
r AS (SELECT nameOrig, step, nameDest, amount FROM s WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount < 10000),
ends AS (SELECT DISTINCT nameOrig, step AS end_step FROM r),
w AS (
  SELECT e.nameOrig, e.end_step, count(*) AS c, sum(CAST(r.amount AS DECIMAL(18,2))) AS t, count(DISTINCT r.nameDest) AS d
  FROM ends e JOIN r ON r.nameOrig = e.nameOrig AND r.step > e.end_step - 72 AND r.step <= e.end_step
  GROUP BY 1, 2)
SELECT nameOrig AS account_id, end_step, CAST(c AS BIGINT) AS transaction_count, CAST(t AS DOUBLE) AS total_amount,
       CAST(d AS BIGINT) AS unique_destinations
FROM w WHERE c >= 2 AND t >= 10000 AND d > 1
