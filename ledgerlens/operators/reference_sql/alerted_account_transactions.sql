WITH acc AS (SELECT DISTINCT account_id FROM alert_log WHERE account_id IS NOT NULL),
s AS (SELECT txn_id, step, type, amount, nameOrig, nameDest FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT'))
SELECT acc.account_id, 'sender' AS role, txn_id, step, type, amount, nameDest AS counterparty FROM s JOIN acc ON s.nameOrig = acc.account_id
UNION ALL
SELECT acc.account_id, 'receiver' AS role, txn_id, step, type, amount, nameOrig AS counterparty FROM s JOIN acc ON s.nameDest = acc.account_id
