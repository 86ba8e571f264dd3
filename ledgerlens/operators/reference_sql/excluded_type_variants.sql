WITH n AS (
  SELECT type, amount, translate(upper(regexp_replace(type, '^[\s\x{00A0}\x{2007}\x{202F}]+|[\s\x{00A0}\x{2007}\x{202F}]+$', '', 'g')), '- ', '__') AS normalized
  FROM ledger)
SELECT type, any_value(normalized) AS normalized, CAST(count(*) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))), 0) AS DOUBLE) AS amount_sum
FROM n WHERE type NOT IN ('TRANSFER', 'CASH_OUT') AND normalized IN ('TRANSFER', 'CASH_OUT') GROUP BY type
