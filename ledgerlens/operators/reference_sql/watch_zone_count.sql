SELECT CAST(count(*) AS BIGINT) AS watch_zone_rows FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND NOT isnan(amount) AND amount >= 9000 AND amount < 10000
