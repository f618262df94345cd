-- fraud_loss_report: transactions, frauds and dollars by month, channel, country and segment, with every subtotal.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
u AS (SELECT *, CASE WHEN upper(trim(currency_cd)) = 'USD' THEN amount WHEN exchange_rate IS NULL OR exchange_rate = 0 OR amount IS NULL THEN NULL
  ELSE round_even(amount / exchange_rate, 2) END AS usd, CASE WHEN trim(fraud_ind, E' \t') IN ('1', 'true', 'True', 'TRUE')
    OR (regexp_full_match(trim(fraud_ind, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(fraud_ind, E' \t') AS DOUBLE) = 1)
    THEN 1 ELSE 0 END AS label,
  CASE WHEN regexp_full_match(trim(CAST(trx_date AS VARCHAR), E' \t\r\n'), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(trx_date AS VARCHAR), '%Y%m%d') AS DATE) END AS tdate FROM kept),
k AS (SELECT label, CAST(coalesce(CASE WHEN isnan(usd) THEN 0 ELSE usd END, 0) AS DECIMAL(28,6)) AS usd, coalesce(strftime(tdate, '%Y-%m'), 'UNKNOWN') AS month, coalesce(nullif(upper(regexp_replace(trx_origin_cd, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') AS channel,
  coalesce(nullif(upper(regexp_replace(ip_country_cd, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') AS country, coalesce(nullif(upper(regexp_replace(customer_segment_name, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN') AS segment FROM u)
SELECT month, channel, country, segment, count(*) AS transactions, CAST(sum(label) AS BIGINT) AS frauds, CAST(sum(usd) AS DOUBLE) AS usd_total,
  CAST(sum(CASE WHEN label = 1 THEN usd ELSE 0 END) AS DOUBLE) AS fraud_usd, sum(label) / CAST(count(*) AS DOUBLE) AS fraud_rate
FROM k GROUP BY CUBE (month, channel, country, segment)
