WITH sv AS (SELECT nameOrig, CAST(count(amount) AS BIGINT) AS total_tx,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_amount,
       CAST(count(DISTINCT step) AS BIGINT) AS steps_active,
       CASE WHEN count(DISTINCT step) = 0 THEN NULL ELSE CAST(count(amount) AS DOUBLE) / count(DISTINCT step) END AS avg_tx_per_step
FROM (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')) s WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT * FROM (WITH v AS (SELECT CAST(total_tx AS DOUBLE) AS x FROM sv WHERE total_tx IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS k FROM v),
c AS (SELECT count(*) AS n FROM v)
SELECT 'total_tx' AS measure, CAST((SELECT n FROM c) AS BIGINT) AS n, (SELECT avg(x) FROM v) AS mean,
       (SELECT stddev_samp(x) FROM v) AS std, (SELECT min(x) FROM v) AS min,
       (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.25 - floor((n - 1) * 0.25)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.25) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.25) AS BIGINT)) AS p25, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.5 - floor((n - 1) * 0.5)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.5) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.5) AS BIGINT)) AS p50, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.75 - floor((n - 1) * 0.75)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.75) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.75) AS BIGINT)) AS p75, (SELECT max(x) FROM v) AS max)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(steps_active AS DOUBLE) AS x FROM sv WHERE steps_active IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS k FROM v),
c AS (SELECT count(*) AS n FROM v)
SELECT 'steps_active' AS measure, CAST((SELECT n FROM c) AS BIGINT) AS n, (SELECT avg(x) FROM v) AS mean,
       (SELECT stddev_samp(x) FROM v) AS std, (SELECT min(x) FROM v) AS min,
       (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.25 - floor((n - 1) * 0.25)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.25) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.25) AS BIGINT)) AS p25, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.5 - floor((n - 1) * 0.5)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.5) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.5) AS BIGINT)) AS p50, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.75 - floor((n - 1) * 0.75)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.75) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.75) AS BIGINT)) AS p75, (SELECT max(x) FROM v) AS max)
UNION ALL
SELECT * FROM (WITH v AS (SELECT CAST(avg_tx_per_step AS DOUBLE) AS x FROM sv WHERE avg_tx_per_step IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS k FROM v),
c AS (SELECT count(*) AS n FROM v)
SELECT 'avg_tx_per_step' AS measure, CAST((SELECT n FROM c) AS BIGINT) AS n, (SELECT avg(x) FROM v) AS mean,
       (SELECT stddev_samp(x) FROM v) AS std, (SELECT min(x) FROM v) AS min,
       (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.25 - floor((n - 1) * 0.25)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.25) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.25) AS BIGINT)) AS p25, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.5 - floor((n - 1) * 0.5)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.5) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.5) AS BIGINT)) AS p50, (SELECT lo.x + (hi.x - lo.x) * ((n - 1) * 0.75 - floor((n - 1) * 0.75)) FROM r lo, r hi, c
          WHERE lo.k = CAST(floor((n - 1) * 0.75) AS BIGINT) AND hi.k = CAST(ceil((n - 1) * 0.75) AS BIGINT)) AS p75, (SELECT max(x) FROM v) AS max)
