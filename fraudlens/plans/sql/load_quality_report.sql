-- load_quality_report: per transaction column, rows, nulls on arrival, values lost to parsing and distinct raw values.
-- Stated over the raw tables, registered as views under their names (DuckDB).
SELECT 'rt_frd_jump_key' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rt_frd_jump_key IS NULL) AS null_raw, count(*) FILTER (WHERE rt_frd_jump_key IS NOT NULL AND (rt_frd_jump_key) IS NULL) AS null_parsed, count(DISTINCT rt_frd_jump_key) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'correlative_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE correlative_no IS NULL) AS null_raw, count(*) FILTER (WHERE correlative_no IS NOT NULL AND (correlative_no) IS NULL) AS null_parsed, count(DISTINCT correlative_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'fraud_ind' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fraud_ind IS NULL) AS null_raw, count(*) FILTER (WHERE fraud_ind IS NOT NULL AND (fraud_ind) IS NULL) AS null_parsed, count(DISTINCT fraud_ind) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'customer_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_no IS NULL) AS null_raw, count(*) FILTER (WHERE customer_no IS NOT NULL AND (customer_no) IS NULL) AS null_parsed, count(DISTINCT customer_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'account_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE account_no IS NULL) AS null_raw, count(*) FILTER (WHERE account_no IS NOT NULL AND (account_no) IS NULL) AS null_parsed, count(DISTINCT account_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'destination_account_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE destination_account_no IS NULL) AS null_raw, count(*) FILTER (WHERE destination_account_no IS NOT NULL AND (destination_account_no) IS NULL) AS null_parsed, count(DISTINCT destination_account_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'device_hash_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE device_hash_no IS NULL) AS null_raw, count(*) FILTER (WHERE device_hash_no IS NOT NULL AND (device_hash_no) IS NULL) AS null_parsed, count(DISTINCT device_hash_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'connection_ip_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE connection_ip_no IS NULL) AS null_raw, count(*) FILTER (WHERE connection_ip_no IS NOT NULL AND (connection_ip_no) IS NULL) AS null_parsed, count(DISTINCT connection_ip_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'phone_cell_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE phone_cell_no IS NULL) AS null_raw, count(*) FILTER (WHERE phone_cell_no IS NOT NULL AND (phone_cell_no) IS NULL) AS null_parsed, count(DISTINCT phone_cell_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'email_line' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email_line IS NULL) AS null_raw, count(*) FILTER (WHERE email_line IS NOT NULL AND (email_line) IS NULL) AS null_parsed, count(DISTINCT email_line) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'trx_total_amt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trx_total_amt IS NULL) AS null_raw, count(*) FILTER (WHERE trx_total_amt IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(22,4)) END) IS NULL) AS null_parsed, count(DISTINCT trx_total_amt) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'available_amt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE available_amt IS NULL) AS null_raw, count(*) FILTER (WHERE available_amt IS NOT NULL AND (CASE WHEN NOT isnan(available_amt) THEN TRY_CAST(CAST(available_amt AS VARCHAR) AS DECIMAL(22,4)) END) IS NULL) AS null_parsed, count(DISTINCT available_amt) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'exchange_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE exchange_rate IS NULL) AS null_raw, count(*) FILTER (WHERE exchange_rate IS NOT NULL AND (CASE WHEN NOT isnan(exchange_rate) THEN TRY_CAST(CAST(exchange_rate AS VARCHAR) AS DECIMAL(22,12)) END) IS NULL) AS null_parsed, count(DISTINCT exchange_rate) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'currency_cd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency_cd IS NULL) AS null_raw, count(*) FILTER (WHERE currency_cd IS NOT NULL AND (currency_cd) IS NULL) AS null_parsed, count(DISTINCT currency_cd) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'trx_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trx_date IS NULL) AS null_raw, count(*) FILTER (WHERE trx_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END) IS NULL) AS null_parsed, count(DISTINCT trx_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'trx_hour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trx_hour IS NULL) AS null_raw, count(*) FILTER (WHERE trx_hour IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END) IS NULL) AS null_parsed, count(DISTINCT trx_hour) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'trx_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trx_dt IS NULL) AS null_raw, count(*) FILTER (WHERE trx_dt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END) IS NULL) AS null_parsed, count(DISTINCT trx_dt) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'transaction_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE transaction_dt IS NULL) AS null_raw, count(*) FILTER (WHERE transaction_dt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(CAST(transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END) IS NULL) AS null_parsed, count(DISTINCT transaction_dt) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'account_opening_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE account_opening_date IS NULL) AS null_raw, count(*) FILTER (WHERE account_opening_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END) IS NULL) AS null_parsed, count(DISTINCT account_opening_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'customer_bonding_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_bonding_date IS NULL) AS null_raw, count(*) FILTER (WHERE customer_bonding_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END) IS NULL) AS null_parsed, count(DISTINCT customer_bonding_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'dst_acc_op_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dst_acc_op_date IS NULL) AS null_raw, count(*) FILTER (WHERE dst_acc_op_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END) IS NULL) AS null_parsed, count(DISTINCT dst_acc_op_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'last_movement_account_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_movement_account_date IS NULL) AS null_raw, count(*) FILTER (WHERE last_movement_account_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END) IS NULL) AS null_parsed, count(DISTINCT last_movement_account_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'birth_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE birth_date IS NULL) AS null_raw, count(*) FILTER (WHERE birth_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(CAST(birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END) IS NULL) AS null_parsed, count(DISTINCT birth_date) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'audit_dt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE audit_dt IS NULL) AS null_raw, count(*) FILTER (WHERE audit_dt IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(regexp_replace(audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL) AS null_parsed, count(DISTINCT audit_dt) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'trx_origin_cd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trx_origin_cd IS NULL) AS null_raw, count(*) FILTER (WHERE trx_origin_cd IS NOT NULL AND (trx_origin_cd) IS NULL) AS null_parsed, count(DISTINCT trx_origin_cd) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'ip_country_cd' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ip_country_cd IS NULL) AS null_raw, count(*) FILTER (WHERE ip_country_cd IS NOT NULL AND (ip_country_cd) IS NULL) AS null_parsed, count(DISTINCT ip_country_cd) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'customer_segment_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_segment_name IS NULL) AS null_raw, count(*) FILTER (WHERE customer_segment_name IS NOT NULL AND (customer_segment_name) IS NULL) AS null_parsed, count(DISTINCT customer_segment_name) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'os_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE os_name IS NULL) AS null_raw, count(*) FILTER (WHERE os_name IS NOT NULL AND (os_name) IS NULL) AS null_parsed, count(DISTINCT os_name) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'city_or_location_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city_or_location_name IS NULL) AS null_raw, count(*) FILTER (WHERE city_or_location_name IS NOT NULL AND (city_or_location_name) IS NULL) AS null_parsed, count(DISTINCT city_or_location_name) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'destination_entity_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE destination_entity_name IS NULL) AS null_raw, count(*) FILTER (WHERE destination_entity_name IS NOT NULL AND (destination_entity_name) IS NULL) AS null_parsed, count(DISTINCT destination_entity_name) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS null_raw, count(*) FILTER (WHERE session_id IS NOT NULL AND (session_id) IS NULL) AS null_parsed, count(DISTINCT session_id) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'cookie_text' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cookie_text IS NULL) AS null_raw, count(*) FILTER (WHERE cookie_text IS NOT NULL AND (cookie_text) IS NULL) AS null_parsed, count(DISTINCT cookie_text) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'imei_no' AS column_name, count(*) AS rows, count(*) FILTER (WHERE imei_no IS NULL) AS null_raw, count(*) FILTER (WHERE imei_no IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(CAST(imei_no AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(regexp_replace(CAST(imei_no AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS DECIMAL(30,0)) END) IS NULL) AS null_parsed, count(DISTINCT imei_no) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'device_risk_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE device_risk_score IS NULL) AS null_raw, count(*) FILTER (WHERE device_risk_score IS NOT NULL AND (device_risk_score) IS NULL) AS null_parsed, count(DISTINCT device_risk_score) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'browsing_habits_score' AS column_name, count(*) AS rows, count(*) FILTER (WHERE browsing_habits_score IS NULL) AS null_raw, count(*) FILTER (WHERE browsing_habits_score IS NOT NULL AND (browsing_habits_score) IS NULL) AS null_parsed, count(DISTINCT browsing_habits_score) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'response_auth_3_ind' AS column_name, count(*) AS rows, count(*) FILTER (WHERE response_auth_3_ind IS NULL) AS null_raw, count(*) FILTER (WHERE response_auth_3_ind IS NOT NULL AND (response_auth_3_ind) IS NULL) AS null_parsed, count(DISTINCT response_auth_3_ind) AS distinct_raw FROM bank_transactions
UNION ALL SELECT 'ingested_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingested_at IS NULL) AS null_raw, count(*) FILTER (WHERE ingested_at IS NOT NULL AND (ingested_at) IS NULL) AS null_parsed, count(DISTINCT ingested_at) AS distinct_raw FROM bank_transactions
