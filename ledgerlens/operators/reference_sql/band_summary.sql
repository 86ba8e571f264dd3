WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT'))
SELECT '9000-10000' AS band, 9000.0::DOUBLE AS lo, 10000.0::DOUBLE AS hi, CAST(count(*) AS BIGINT) AS scoped_rows,
       CAST(count(*) FILTER (WHERE amount BETWEEN 9000 AND 10000) AS BIGINT) AS band_rows,
       CAST(count(DISTINCT CASE WHEN amount BETWEEN 9000 AND 10000 THEN nameOrig END) AS BIGINT) AS band_senders FROM s
UNION ALL
SELECT '8000-10000', 8000.0::DOUBLE, 10000.0::DOUBLE, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE amount BETWEEN 8000 AND 10000) AS BIGINT),
       CAST(count(DISTINCT CASE WHEN amount BETWEEN 8000 AND 10000 THEN nameOrig END) AS BIGINT) FROM s
