SELECT type, CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS fraud_count FROM ledger WHERE type IS NOT NULL GROUP BY type ORDER BY fraud_count DESC, type
