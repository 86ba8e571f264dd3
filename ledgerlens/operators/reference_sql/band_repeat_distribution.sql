WITH c AS (SELECT nameOrig, count(*) AS band_count FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s
           WHERE nameOrig IS NOT NULL AND amount BETWEEN 8000 AND 10000 GROUP BY nameOrig)
SELECT CAST(band_count AS BIGINT) AS band_count, CAST(count(*) AS BIGINT) AS senders FROM c
GROUP BY band_count ORDER BY senders DESC, band_count LIMIT 10
