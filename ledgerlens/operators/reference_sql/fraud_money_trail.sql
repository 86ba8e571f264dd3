WITH RECURSIVE payments AS (
  SELECT DISTINCT txn_id, step, nameOrig, nameDest, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, isFraud
  FROM (SELECT * FROM ledger UNION ALL SELECT * FROM partner_ledger)
  WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL),
trail AS (
  SELECT txn_id, step, nameDest, CAST(0 AS BIGINT) AS hops FROM payments WHERE isFraud = 1
  UNION
  SELECT p.txn_id, p.step, p.nameDest, t.hops + 1
  FROM trail t JOIN payments p ON p.nameOrig = t.nameDest AND p.step > t.step AND p.step - t.step <= 24)
SELECT p.txn_id, p.step, p.nameOrig, p.nameDest, p.amount, min(t.hops) AS hops
FROM payments p JOIN trail t ON p.txn_id = t.txn_id GROUP BY ALL
