SELECT txn_id, step, type, amount, nameOrig, nameDest FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND NOT isnan(amount) AND amount < 10000
