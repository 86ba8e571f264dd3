WITH c AS (SELECT nameOrig, count(*) AS n FROM (SELECT * FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL AND amount < 10000) x GROUP BY nameOrig)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS senders,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_senders, CAST(count(DISTINCT n) AS BIGINT) AS distinct_count_values
FROM c
