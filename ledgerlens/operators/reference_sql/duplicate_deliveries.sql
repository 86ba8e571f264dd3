WITH v AS (
  SELECT txn_id, count(*) AS copies, min(received_at) AS f, max(received_at) AS l
  FROM ledger GROUP BY txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
                       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud)
SELECT txn_id, CAST(sum(copies) AS BIGINT) AS copies, timezone('UTC', min(f)) AS first_received,
       timezone('UTC', max(l)) AS last_received, count(*) = 1 AS identical
FROM v GROUP BY txn_id HAVING sum(copies) > 1
