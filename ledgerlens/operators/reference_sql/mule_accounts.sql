WITH s AS (SELECT *, CAST(floor((step - 1) / 24.0) + 1 AS BIGINT) AS day,
                  CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2)) AS c
           FROM ledger WHERE type IN ('TRANSFER', 'CASH_OUT') AND step IS NOT NULL),
i AS (SELECT nameDest AS account_id, day, count(DISTINCT nameOrig) AS senders_in, sum(c) AS cents_in
      FROM s WHERE nameDest IS NOT NULL GROUP BY 1, 2),
o AS (SELECT nameOrig AS account_id, day, count(DISTINCT nameDest) AS receivers_out, sum(c) AS cents_out
      FROM s WHERE nameOrig IS NOT NULL GROUP BY 1, 2),
b AS (SELECT i.account_id, i.day, senders_in, cents_in, receivers_out, cents_out,
             CASE WHEN cents_in IS NULL OR cents_in = 0 THEN NULL ELSE CAST(cents_out AS DOUBLE) / CAST(cents_in AS DOUBLE) END AS pass_through
      FROM i JOIN o ON i.account_id = o.account_id AND i.day = o.day)
SELECT account_id, day, CAST(senders_in AS BIGINT) AS senders_in, CAST(cents_in AS DOUBLE) AS amount_in,
       CAST(receivers_out AS BIGINT) AS receivers_out, CAST(cents_out AS DOUBLE) AS amount_out, pass_through
FROM b WHERE senders_in >= 3 AND receivers_out >= 3 AND pass_through >= 0.8
