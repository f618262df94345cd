-- parse_int_dates: yyyyMMdd integer dates of both feeds as dates; anything but 8 digits forming a real day is null.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH f AS (SELECT 1)
SELECT 'bank_transactions' AS source, rt_frd_jump_key AS id,
  CASE WHEN regexp_full_match(CAST(trx_date AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(trx_date AS VARCHAR), '%Y%m%d') AS DATE) END AS trx_date,
  CASE WHEN regexp_full_match(CAST(transaction_dt AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(transaction_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS transaction_dt,
  CASE WHEN regexp_full_match(CAST(birth_date AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(birth_date AS VARCHAR), '%Y%m%d') AS DATE) END AS birth_date,
  NULL::DATE AS reception_date, NULL::DATE AS investigation_date
FROM bank_transactions
UNION ALL
SELECT 'case_outcomes', case_id,
  CASE WHEN regexp_full_match(CAST(trx_date AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(trx_date AS VARCHAR), '%Y%m%d') AS DATE) END,
  NULL, NULL,
  CASE WHEN regexp_full_match(CAST(reception_date AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(reception_date AS VARCHAR), '%Y%m%d') AS DATE) END,
  CASE WHEN regexp_full_match(CAST(investigation_date AS VARCHAR), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(investigation_date AS VARCHAR), '%Y%m%d') AS DATE) END
FROM case_outcomes
