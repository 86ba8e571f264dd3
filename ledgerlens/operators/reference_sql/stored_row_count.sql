SELECT CAST(count(*) AS BIGINT) AS total FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')
