SELECT step, CAST(count(*) AS BIGINT) AS row_count FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND step IS NOT NULL GROUP BY step ORDER BY step
