WITH s AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) x WHERE nameOrig IS NOT NULL),
b AS (SELECT DISTINCT nameOrig FROM s WHERE amount BETWEEN 9000 AND 10000),
c AS (SELECT s.nameOrig, count(*) AS payment_count FROM s JOIN b ON s.nameOrig = b.nameOrig GROUP BY s.nameOrig)
SELECT CAST(payment_count AS BIGINT) AS payment_count, CAST(count(*) AS BIGINT) AS senders FROM c
GROUP BY payment_count ORDER BY senders DESC, payment_count LIMIT 10
