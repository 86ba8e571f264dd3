SELECT file_name, line_no, CAST(TRY_CAST(trim(txn_id) AS DOUBLE) AS BIGINT) AS txn_id,
       CAST(TRY_CAST(trim(step) AS DOUBLE) AS BIGINT) AS step, type, CASE WHEN coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount, nameOrig,
       CASE WHEN coalesce(regexp_full_match(trim(oldbalanceOrg), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(oldbalanceOrg) AS DOUBLE) END AS oldbalanceOrg, CASE WHEN coalesce(regexp_full_match(trim(newbalanceOrig), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(newbalanceOrig) AS DOUBLE) END AS newbalanceOrig, nameDest,
       CASE WHEN coalesce(regexp_full_match(trim(oldbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(oldbalanceDest) AS DOUBLE) END AS oldbalanceDest, CASE WHEN coalesce(regexp_full_match(trim(newbalanceDest), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN TRY_CAST(trim(newbalanceDest) AS DOUBLE) END AS newbalanceDest,
       CAST(CASE trim(isFraud) WHEN '0' THEN 0 WHEN '1' THEN 1 END AS INTEGER) AS isFraud, CAST(CASE trim(isFlaggedFraud) WHEN '0' THEN 0 WHEN '1' THEN 1 END AS INTEGER) AS isFlaggedFraud
FROM (SELECT *, CASE WHEN NOT coalesce(coalesce(regexp_full_match(trim(txn_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(trim(txn_id) AS DOUBLE) = floor(TRY_CAST(trim(txn_id) AS DOUBLE)), false) THEN 'bad_txn_id' WHEN NOT coalesce(coalesce(regexp_full_match(trim(step), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(trim(step) AS DOUBLE) = floor(TRY_CAST(trim(step) AS DOUBLE)), false) THEN 'bad_step'
     WHEN NOT coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_amount' WHEN (type IS NULL OR trim(type) = '') THEN 'missing_type'
     WHEN (nameOrig IS NULL OR trim(nameOrig) = '') THEN 'missing_sender' WHEN (nameDest IS NULL OR trim(nameDest) = '') THEN 'missing_receiver' END AS reason FROM (SELECT DISTINCT * FROM ledger_drop) d) c WHERE reason IS NULL
