-- transactions_typed_load: the keyed transaction rows typed by the data dictionary, junk nulled.
-- Stated over the raw tables, registered as views under their names (DuckDB).
SELECT rt_frd_jump_key AS rt_frd_jump_key,
  correlative_no,
  fraud_ind,
  customer_no,
  account_no,
  destination_account_no,
  device_hash_no,
  connection_ip_no,
  phone_cell_no,
  email_line,
  CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(22,4)) END AS trx_total_amt,
  CASE WHEN NOT isnan(available_amt) THEN TRY_CAST(CAST(available_amt AS VARCHAR) AS DECIMAL(22,4)) END AS available_amt,
  CASE WHEN NOT isnan(exchange_rate) THEN TRY_CAST(CAST(exchange_rate AS VARCHAR) AS DECIMAL(22,12)) END AS exchange_rate,
  currency_cd,
  CASE WHEN regexp_full_match(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS trx_date,
  CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS trx_hour,
  CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS trx_dt,
  CASE WHEN regexp_full_match(regexp_replace(CAST(transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS transaction_dt,
  CASE WHEN regexp_full_match(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS account_opening_date,
  CASE WHEN regexp_full_match(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS customer_bonding_date,
  CASE WHEN regexp_full_match(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS dst_acc_op_date,
  CASE WHEN regexp_full_match(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS last_movement_account_date,
  CASE WHEN regexp_full_match(regexp_replace(CAST(birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS birth_date,
  CASE WHEN regexp_full_match(regexp_replace(audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(regexp_replace(audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS audit_dt,
  trx_origin_cd,
  ip_country_cd,
  customer_segment_name,
  os_name,
  city_or_location_name,
  destination_entity_name,
  session_id,
  cookie_text,
  CASE WHEN regexp_full_match(regexp_replace(CAST(imei_no AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(split_part(regexp_replace(CAST(imei_no AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS DECIMAL(30,0)) END AS imei_no,
  device_risk_score,
  browsing_habits_score,
  response_auth_3_ind,
  ingested_at
FROM bank_transactions WHERE correlative_no IS NOT NULL
