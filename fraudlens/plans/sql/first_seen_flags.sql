-- first_seen_flags: per transaction, whether it is the customer's first use of its device, IP address and destination.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
fs AS (SELECT correlative_no, customer_no, CASE WHEN customer_no IS NULL OR device_hash_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, device_hash_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_device, CASE WHEN customer_no IS NULL OR connection_ip_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, connection_ip_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_ip,
  CASE WHEN customer_no IS NULL OR destination_account_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, destination_account_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_destination FROM kept)
SELECT * FROM fs
