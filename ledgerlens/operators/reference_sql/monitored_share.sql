SELECT CAST(count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')) AS BIGINT) AS kept_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(round(CAST(count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')) AS DECIMAL(38,6)) * 100 / count(*), 1) AS DOUBLE) END AS kept_percent
FROM ledger
