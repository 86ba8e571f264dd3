SELECT * FROM (WITH v AS (SELECT amount AS x FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE amount IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
p AS (SELECT lo, (hi - lo) / 100.0 AS w FROM st),
b AS (SELECT CAST(least(floor((x - lo) / w) + 1, 100) AS INTEGER) AS bin FROM v, p),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper FROM p, range(1, 101) t(i))
SELECT g.bin, g.lower, g.upper, CAST(count(b.bin) AS BIGINT) AS count FROM g LEFT JOIN b ON g.bin = b.bin
GROUP BY g.bin, g.lower, g.upper) h ORDER BY bin
