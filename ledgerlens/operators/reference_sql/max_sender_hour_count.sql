SELECT max(tx_count) AS max_tx_count FROM (SELECT step, nameOrig, CAST(count(*) AS BIGINT) AS tx_count FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND step IS NOT NULL AND nameOrig IS NOT NULL GROUP BY step, nameOrig) h
