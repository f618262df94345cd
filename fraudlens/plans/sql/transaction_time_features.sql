-- transaction_time_features: calendar parts, night and weekend flags and log amount per labelled transaction.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{8}') THEN TRY_CAST(try_strptime(regexp_replace(CAST(trx_date AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y%m%d') AS DATE) END AS tdate, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1)
SELECT correlative_no, CAST(isodow(tdate) - 1 AS INTEGER) AS dayofweek, CAST(day(tdate) AS INTEGER) AS day,
  CAST(month(tdate) AS INTEGER) AS month, CAST(year(tdate) AS INTEGER) AS year, hour AS hour_clean,
  CASE WHEN hour >= 0 AND (hour <= 6 OR hour >= 23) THEN 1 ELSE 0 END AS is_night,
  CASE WHEN isodow(tdate) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN amount IS NOT NULL THEN ln(1 + greatest(amount, 0)) END AS amount_log
FROM kept
