WITH groups AS (WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
r AS (SELECT nameOrig, CAST(floor(step / 72.0) AS BIGINT) AS bucket, step, amount, nameDest
      FROM s WHERE nameOrig IS NOT NULL AND step IS NOT NULL AND amount < 10000),
g AS (
  SELECT nameOrig, bucket, count(amount) AS c, sum(CAST(amount AS DECIMAL(18,2))) AS t,
         count(DISTINCT nameDest) AS d, list(step ORDER BY step) AS steps
  FROM r GROUP BY 1, 2)
SELECT nameOrig, bucket, CAST(c AS BIGINT) AS transaction_count, CAST(t AS DOUBLE) AS total_amount,
       CAST(d AS BIGINT) AS unique_destinations, steps, 'STRUCTURING' AS rule
FROM g WHERE c >= 2 AND t >= 10000 AND d > 1),
spikes AS (WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
t AS (SELECT nameOrig, CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total, count(amount) AS c
      FROM s WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
r AS (SELECT total AS v, row_number() OVER (ORDER BY total) - 1 AS k FROM t),
n AS (SELECT count(*) AS n FROM t),
th AS (SELECT (SELECT CASE WHEN n.n = 0 THEN NULL ELSE
   (SELECT lo.v + (hi.v - lo.v) * ((n.n - 1) * 95 / 100.0 - floor((n.n - 1) * 95 / 100.0))
    FROM r lo, r hi
    WHERE lo.k = CAST(floor((n.n - 1) * 95 / 100.0) AS BIGINT) AND hi.k = CAST(ceil((n.n - 1) * 95 / 100.0) AS BIGINT)) END
 FROM n) AS threshold)
SELECT nameOrig, total AS total_amount, CAST(c AS BIGINT) AS transaction_count, threshold, 'VELOCITY_SPIKE' AS rule
FROM t, th WHERE total >= threshold AND c >= 2),
dormant AS (WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
p AS (
  SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(amount) AS c,
         first(amount ORDER BY step, txn_id) FILTER (WHERE amount IS NOT NULL) AS first_amount
  FROM s WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig)
SELECT nameOrig, first_step, last_step, CAST(c AS BIGINT) AS transaction_count, last_step - first_step AS step_gap,
       first_amount AS first_transaction_amount, 'DORMANT_ACTIVITY' AS rule
FROM p WHERE last_step - first_step >= 30 AND first_amount >= 50000),
chains AS (WITH e AS (SELECT txn_id, step, nameOrig, nameDest, amount FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL),
pr AS (
  SELECT h1.txn_id AS txn_id_1, h1.step AS step_1, h1.nameOrig AS account_a, h1.nameDest AS account_b, h1.amount AS amount_1,
         h2.txn_id AS txn_id_2, h2.step AS step_2, h2.nameDest AS account_c, h2.amount AS amount_2,
         h2.step - h1.step AS step_gap
  FROM e h1 JOIN e h2 ON h1.nameDest = h2.nameOrig
  WHERE h2.step > h1.step AND h2.step - h1.step <= 24 AND h2.nameDest <> h1.nameOrig)
SELECT txn_id_1, step_1, account_a, account_b, amount_1, txn_id_2, step_2, account_c, amount_2, step_gap,
       'RAPID_MOVEMENT' AS rule
FROM pr),
payments AS (
  SELECT DISTINCT txn_id, step, type, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, nameOrig, nameDest
  FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
marked AS (
  SELECT *, list_filter([
    CASE WHEN amount < 10000 AND (nameOrig, CAST(floor(step / 72.0) AS BIGINT)) IN (SELECT (nameOrig, bucket) FROM groups) THEN 'STRUCTURING' END,
    CASE WHEN amount IS NOT NULL AND nameOrig IN (SELECT nameOrig FROM spikes) THEN 'VELOCITY_SPIKE' END,
    CASE WHEN amount IS NOT NULL AND step IS NOT NULL AND nameOrig IN (SELECT nameOrig FROM dormant) THEN 'DORMANT_ACTIVITY' END,
    CASE WHEN txn_id IN (SELECT txn_id_1 FROM chains UNION ALL SELECT txn_id_2 FROM chains) THEN 'RAPID_MOVEMENT' END],
    lambda x: x IS NOT NULL) AS rules
  FROM payments)
SELECT * FROM marked WHERE len(rules) > 0
