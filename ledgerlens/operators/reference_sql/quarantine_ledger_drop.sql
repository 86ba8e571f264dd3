SELECT file_name, line_no, reason, amount AS raw_amount FROM (SELECT *, CASE WHEN NOT coalesce(coalesce(regexp_full_match(trim(txn_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(trim(txn_id) AS DOUBLE) = floor(TRY_CAST(trim(txn_id) AS DOUBLE)), false) THEN 'bad_txn_id' WHEN NOT coalesce(coalesce(regexp_full_match(trim(step), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AND TRY_CAST(trim(step) AS DOUBLE) = floor(TRY_CAST(trim(step) AS DOUBLE)), false) THEN 'bad_step'
     WHEN NOT coalesce(regexp_full_match(trim(amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_amount' WHEN (type IS NULL OR trim(type) = '') THEN 'missing_type'
     WHEN (nameOrig IS NULL OR trim(nameOrig) = '') THEN 'missing_sender' WHEN (nameDest IS NULL OR trim(nameDest) = '') THEN 'missing_receiver' END AS reason FROM (SELECT DISTINCT * FROM ledger_drop) d) c WHERE reason IS NOT NULL
