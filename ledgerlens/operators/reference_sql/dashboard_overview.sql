WITH s AS (SELECT * REPLACE (CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount) FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT')),
t AS (SELECT nameOrig, CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total, count(amount) AS c
      FROM s WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
r AS (SELECT total AS v, row_number() OVER (ORDER BY total) - 1 AS k FROM t),
n AS (SELECT count(*) AS n FROM t)
SELECT CAST(count(*) AS BIGINT) AS total_alerts,
       CAST(coalesce(sum(CAST(alert_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_flagged_amount,
       CAST(count(DISTINCT rule) AS BIGINT) AS active_rules,
       (SELECT CASE WHEN n.n = 0 THEN NULL ELSE
   (SELECT lo.v + (hi.v - lo.v) * ((n.n - 1) * 95 / 100.0 - floor((n.n - 1) * 95 / 100.0))
    FROM r lo, r hi
    WHERE lo.k = CAST(floor((n.n - 1) * 95 / 100.0) AS BIGINT) AND hi.k = CAST(ceil((n.n - 1) * 95 / 100.0) AS BIGINT)) END
 FROM n) AS velocity_threshold
FROM alert_log
