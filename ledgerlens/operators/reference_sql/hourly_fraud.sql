SELECT step, CAST(count(*) AS BIGINT) AS fraud_count FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND step IS NOT NULL AND isFraud = 1 GROUP BY step ORDER BY step
