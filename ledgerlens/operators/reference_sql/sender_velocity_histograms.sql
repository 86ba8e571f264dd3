WITH sv AS (SELECT nameOrig, CAST(count(amount) AS BIGINT) AS total_tx,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_amount,
       CAST(count(DISTINCT step) AS BIGINT) AS steps_active,
       CASE WHEN count(DISTINCT step) = 0 THEN NULL ELSE CAST(count(amount) AS DOUBLE) / count(DISTINCT step) END AS avg_tx_per_step
FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT * FROM (SELECT * FROM (WITH v AS (SELECT CAST(total_tx AS DOUBLE) AS x FROM sv),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
p AS (SELECT lo, (hi - lo) / 50.0 AS w FROM st),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin FROM v, p),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM p, range(1, 51) t(i))
SELECT 'total_tx' AS measure, g.bin, g.lower, g.upper, CAST(count(b.bin) AS BIGINT) AS count FROM g LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, g.lower, g.upper) a UNION ALL SELECT * FROM (WITH v AS (SELECT avg_tx_per_step AS x FROM sv WHERE avg_tx_per_step IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
p AS (SELECT lo, (hi - lo) / 50.0 AS w FROM st),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin FROM v, p),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM p, range(1, 51) t(i))
SELECT 'avg_tx_per_step' AS measure, g.bin, g.lower, g.upper, CAST(count(b.bin) AS BIGINT) AS count FROM g LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, g.lower, g.upper) b) u ORDER BY measure, bin
