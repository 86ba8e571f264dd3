WITH e AS (SELECT DISTINCT ON (txn_id) * FROM (SELECT txn_id, step, nameOrig, nameDest, amount FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL) x)
SELECT [e1.txn_id, e2.txn_id, e3.txn_id] AS txn_ids, [e1.nameOrig, e1.nameDest, e2.nameDest, e3.nameDest] AS accounts,
       e1.step AS first_step, e3.step AS last_step, e1.amount AS first_amount, e3.amount AS last_amount
FROM e e1 JOIN e e2 ON e2.nameOrig = e1.nameDest JOIN e e3 ON e3.nameOrig = e2.nameDest
WHERE e2.step > e1.step AND e2.step - e1.step <= 24 AND e3.step > e2.step AND e3.step - e2.step <= 24
  AND e1.nameOrig <> e1.nameDest AND e1.nameOrig <> e2.nameDest AND e1.nameOrig <> e3.nameDest
  AND e1.nameDest <> e2.nameDest AND e1.nameDest <> e3.nameDest AND e2.nameDest <> e3.nameDest
