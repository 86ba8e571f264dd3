SELECT type, CAST(count(*) AS BIGINT) AS row_count FROM ledger WHERE type IS NOT NULL GROUP BY type ORDER BY row_count DESC, type
