SELECT txn_id, step, type, amount, nameOrig, nameDest, oldbalanceOrg, isFraud FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')
