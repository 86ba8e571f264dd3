SELECT 'txn_id' AS column_name, CAST(1 AS INTEGER) AS position, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'step' AS column_name, CAST(2 AS INTEGER) AS position, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE step IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'type' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'amount' AS column_name, CAST(4 AS INTEGER) AS position, 'double' AS data_type, CAST(count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'nameOrig' AS column_name, CAST(5 AS INTEGER) AS position, 'string' AS data_type, CAST(count(*) FILTER (WHERE nameOrig IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'oldbalanceOrg' AS column_name, CAST(6 AS INTEGER) AS position, 'double' AS data_type, CAST(count(*) FILTER (WHERE oldbalanceOrg IS NULL OR isnan(oldbalanceOrg)) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'newbalanceOrig' AS column_name, CAST(7 AS INTEGER) AS position, 'double' AS data_type, CAST(count(*) FILTER (WHERE newbalanceOrig IS NULL OR isnan(newbalanceOrig)) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'nameDest' AS column_name, CAST(8 AS INTEGER) AS position, 'string' AS data_type, CAST(count(*) FILTER (WHERE nameDest IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'oldbalanceDest' AS column_name, CAST(9 AS INTEGER) AS position, 'double' AS data_type, CAST(count(*) FILTER (WHERE oldbalanceDest IS NULL OR isnan(oldbalanceDest)) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'newbalanceDest' AS column_name, CAST(10 AS INTEGER) AS position, 'double' AS data_type, CAST(count(*) FILTER (WHERE newbalanceDest IS NULL OR isnan(newbalanceDest)) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'isFraud' AS column_name, CAST(11 AS INTEGER) AS position, 'int' AS data_type, CAST(count(*) FILTER (WHERE isFraud IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'isFlaggedFraud' AS column_name, CAST(12 AS INTEGER) AS position, 'int' AS data_type, CAST(count(*) FILTER (WHERE isFlaggedFraud IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
UNION ALL
SELECT 'received_at' AS column_name, CAST(13 AS INTEGER) AS position, 'timestamp' AS data_type, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count, CAST(13 AS INTEGER) AS column_count FROM ledger
