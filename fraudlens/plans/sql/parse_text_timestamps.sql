-- parse_text_timestamps: text timestamps of the transaction feed as zone-less timestamps; other text is null.
-- Stated over the raw tables, registered as views under their names (DuckDB).
SELECT rt_frd_jump_key,
CASE WHEN regexp_full_match(trim(trx_dt, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trx_dt, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(trx_dt, E' \t\r\n'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(trx_dt, E' \t\r\n'), '%Y/%m/%d %H:%M') END AS trx_dt,
CASE WHEN regexp_full_match(trim(account_opening_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(account_opening_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(account_opening_date, E' \t\r\n'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(account_opening_date, E' \t\r\n'), '%Y/%m/%d %H:%M') END AS account_opening_date,
CASE WHEN regexp_full_match(trim(customer_bonding_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(customer_bonding_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(customer_bonding_date, E' \t\r\n'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(customer_bonding_date, E' \t\r\n'), '%Y/%m/%d %H:%M') END AS customer_bonding_date,
CASE WHEN regexp_full_match(trim(dst_acc_op_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(dst_acc_op_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(dst_acc_op_date, E' \t\r\n'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(dst_acc_op_date, E' \t\r\n'), '%Y/%m/%d %H:%M') END AS dst_acc_op_date,
CASE WHEN regexp_full_match(trim(last_movement_account_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(last_movement_account_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(last_movement_account_date, E' \t\r\n'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(trim(last_movement_account_date, E' \t\r\n'), '%Y/%m/%d %H:%M') END AS last_movement_account_date
FROM bank_transactions
