WITH r AS (
  SELECT CAST(floor((step - 1) / 24.0) + 1 AS BIGINT) AS day,
         (epoch_us(received_at) - (epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') + step * 3600000000)) / 3600000000.0 AS delay
  FROM ledger WHERE step IS NOT NULL AND step >= 1)
SELECT day, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_rows,
       max(delay) AS max_delay_hours
FROM r GROUP BY day ORDER BY day
