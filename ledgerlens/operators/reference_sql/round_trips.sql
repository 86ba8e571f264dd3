WITH e AS (SELECT txn_id, step, nameOrig, nameDest, amount FROM (SELECT * FROM ledger UNION ALL SELECT * FROM partner_ledger) WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND step IS NOT NULL)
SELECT h1.txn_id AS txn_id_1, h2.txn_id AS txn_id_2, h1.nameOrig AS account_a, h1.nameDest AS account_b,
       h1.step AS step_1, h2.step AS step_2, h1.amount AS amount_1, h2.amount AS amount_2
FROM e h1 JOIN e h2 ON h2.nameOrig = h1.nameDest AND h2.nameDest = h1.nameOrig
WHERE h1.nameOrig <> h1.nameDest AND h2.step > h1.step AND h2.step - h1.step <= 24
