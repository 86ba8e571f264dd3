WITH e AS (SELECT * FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig IS NOT NULL
              AND nameDest IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount))
SELECT t.txn_id AS transfer_txn_id, c.txn_id AS cashout_txn_id, t.nameOrig AS account_a, t.nameDest AS account_b,
       c.nameDest AS account_c, t.step AS transfer_step, c.step AS cashout_step, t.amount,
       coalesce(t.isFraud = 1 AND c.isFraud = 1, false) AS labelled_fraud
FROM e t JOIN e c ON c.nameOrig = t.nameDest AND CAST(c.amount AS DECIMAL(18,2)) = CAST(t.amount AS DECIMAL(18,2))
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.step >= t.step AND c.step - t.step <= 24
