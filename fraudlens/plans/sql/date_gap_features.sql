-- date_gap_features: year, month, day and days before the transaction date for each secondary date column.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS tdate, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(closing_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(trim(closing_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS cd
  FROM case_outcomes WHERE correlative_no IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY (cd IS NULL) DESC, cd DESC, case_id DESC) AS rn FROM c),
lg AS (SELECT k.correlative_no, 'transaction_dt' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(CAST(k.transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(k.transaction_dt AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'birth_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(CAST(k.birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(k.birth_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'audit_dt' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(k.audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(regexp_replace(k.audit_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'account_opening_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(k.account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(k.account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.account_opening_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'customer_bonding_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(k.customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(k.customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.customer_bonding_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'dst_acc_op_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(k.dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(k.dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.dst_acc_op_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'last_movement_account_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(k.last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(k.last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(k.last_movement_account_date, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'reception_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(CAST(r.reception_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(r.reception_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
UNION ALL SELECT k.correlative_no, 'investigation_date' AS date_column, k.tdate, CAST(CASE WHEN regexp_full_match(regexp_replace(CAST(r.investigation_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(r.investigation_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS TIMESTAMP) AS v FROM kept k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1)
SELECT correlative_no, date_column, CAST(year(v) AS INTEGER) AS year, CAST(month(v) AS INTEGER) AS month, CAST(day(v) AS INTEGER) AS day,
  CAST(floor((epoch(CAST(tdate AS TIMESTAMP)) - epoch(v)) / 86400) AS BIGINT) AS days_since
FROM lg
