WITH r AS (SELECT type, isFraud, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
              oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest FROM ledger WHERE type IS NOT NULL)
SELECT type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS missing_amount_rows,
       CAST(count(*) FILTER (WHERE abs(oldbalanceOrg - amount - newbalanceOrig) > 0.01) AS BIGINT) AS sender_mismatch_rows,
       CAST(count(*) FILTER (WHERE abs(oldbalanceDest + amount - newbalanceDest) > 0.01) AS BIGINT) AS receiver_mismatch_rows,
       CAST(count(*) FILTER (WHERE abs(oldbalanceOrg - amount - newbalanceOrig) > 0.01 AND isFraud = 1) AS BIGINT) AS sender_mismatch_fraud_rows,
       CAST(count(*) FILTER (WHERE abs(oldbalanceDest + amount - newbalanceDest) > 0.01 AND isFraud = 1) AS BIGINT) AS receiver_mismatch_fraud_rows
FROM r GROUP BY type ORDER BY rows DESC, type
