WITH sa AS (SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, CAST(count(amount) AS BIGINT) AS tx_count,
       first(amount ORDER BY step, txn_id) FILTER (WHERE amount IS NOT NULL AND step IS NOT NULL) AS first_amount,
       avg(CASE WHEN isnan(oldbalanceOrg) THEN NULL ELSE oldbalanceOrg END) AS avg_balance,
       max(step) - min(step) AS step_span
FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL GROUP BY nameOrig), dc AS (SELECT * FROM sa WHERE step_span > 100 AND tx_count <= 2)
SELECT * FROM (SELECT * FROM (WITH v AS (SELECT CAST(step_span AS DOUBLE) AS x FROM sa WHERE step_span IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
p AS (SELECT lo, (hi - lo) / 50.0 AS w FROM st),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin FROM v, p),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM p, range(1, 51) t(i))
SELECT 'step_span' AS measure, g.bin, g.lower, g.upper, CAST(count(b.bin) AS BIGINT) AS count FROM g LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, g.lower, g.upper) a UNION ALL SELECT * FROM (WITH v AS (SELECT first_amount AS x FROM dc WHERE first_amount IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
p AS (SELECT lo, (hi - lo) / 50.0 AS w FROM st),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin FROM v, p),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM p, range(1, 51) t(i))
SELECT 'first_amount' AS measure, g.bin, g.lower, g.upper, CAST(count(b.bin) AS BIGINT) AS count FROM g LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, g.lower, g.upper) b) u ORDER BY measure, bin
