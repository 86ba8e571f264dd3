SELECT txn_id, step, type, amount, nameOrig, nameDest FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') ORDER BY txn_id LIMIT 5
