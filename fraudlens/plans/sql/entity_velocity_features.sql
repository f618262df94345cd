-- entity_velocity_features: each party's transactions in the hour, day and week up to each transaction.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
u AS (SELECT *, CASE WHEN upper(trim(currency_cd)) = 'USD' THEN amount WHEN exchange_rate IS NULL OR exchange_rate = 0 OR amount IS NULL THEN NULL
  ELSE round_even(amount / exchange_rate, 2) END AS usd FROM kept WHERE tdt IS NOT NULL),
k AS (SELECT * REPLACE (CAST(coalesce(CASE WHEN isnan(usd) THEN 0 ELSE usd END, 0) AS DECIMAL(28,6)) AS usd) FROM u),
long AS (
  SELECT correlative_no, tdt, usd, 'customer_no' AS entity, customer_no AS value, destination_account_no AS other FROM k UNION ALL
  SELECT correlative_no, tdt, usd, 'device_hash_no' AS entity, device_hash_no AS value, destination_account_no AS other FROM k UNION ALL
  SELECT correlative_no, tdt, usd, 'destination_account_no' AS entity, destination_account_no AS value, customer_no AS other FROM k)
SELECT correlative_no, entity, 1 AS window_hours, count(*) OVER w AS transactions, CAST(sum(usd) OVER w AS DOUBLE) AS usd_total,
  count(DISTINCT other) OVER w AS counterparties FROM long WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY entity, value ORDER BY tdt RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW)
UNION ALL SELECT correlative_no, entity, 24 AS window_hours, count(*) OVER w AS transactions, CAST(sum(usd) OVER w AS DOUBLE) AS usd_total,
  count(DISTINCT other) OVER w AS counterparties FROM long WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY entity, value ORDER BY tdt RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
UNION ALL SELECT correlative_no, entity, 168 AS window_hours, count(*) OVER w AS transactions, CAST(sum(usd) OVER w AS DOUBLE) AS usd_total,
  count(DISTINCT other) OVER w AS counterparties FROM long WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY entity, value ORDER BY tdt RANGE BETWEEN INTERVAL 604799 SECONDS PRECEDING AND CURRENT ROW)
