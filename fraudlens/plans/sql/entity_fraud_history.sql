-- entity_fraud_history: earlier transactions and known frauds of each party at each transaction.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
closings AS (SELECT correlative_no, min(CASE WHEN regexp_full_match(trim(closing_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(trim(closing_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') END) AS closed FROM case_outcomes GROUP BY 1),
k AS (SELECT kept.*, closed, CASE WHEN trim(fraud_ind, E' \t') IN ('1', 'true', 'True', 'TRUE')
    OR (regexp_full_match(trim(fraud_ind, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(fraud_ind, E' \t') AS DOUBLE) = 1)
    THEN 1 ELSE 0 END AS label
  FROM kept LEFT JOIN closings USING (correlative_no)),
long AS (
  SELECT correlative_no, tdt, label, closed, 'customer_no' AS entity, customer_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'account_no' AS entity, account_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'destination_account_no' AS entity, destination_account_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'device_hash_no' AS entity, device_hash_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'connection_ip_no' AS entity, connection_ip_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'phone_cell_no' AS entity, phone_cell_no AS value FROM k UNION ALL
  SELECT correlative_no, tdt, label, closed, 'email_line' AS entity, email_line AS value FROM k),
counted AS (SELECT *, count(*) OVER (PARTITION BY entity, value ORDER BY tdt RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS earlier
  FROM long WHERE tdt IS NOT NULL),
frauds AS (SELECT a.correlative_no, a.entity, count(*) AS known
  FROM counted a JOIN long b ON a.entity = b.entity AND a.value IS NOT DISTINCT FROM b.value
  WHERE b.label = 1 AND b.tdt < a.tdt AND b.closed < a.tdt GROUP BY 1, 2)
SELECT correlative_no, entity, earlier AS earlier_count, coalesce(known, 0) AS known_frauds,
  CASE WHEN earlier = 0 THEN 0.0 ELSE coalesce(known, 0) / CAST(earlier AS DOUBLE) END AS known_fraud_rate
FROM counted LEFT JOIN frauds USING (correlative_no, entity)
UNION ALL SELECT correlative_no, entity, NULL, NULL, NULL FROM long WHERE tdt IS NULL
