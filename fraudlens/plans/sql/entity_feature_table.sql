-- entity_feature_table: per transaction, the split frequency and train fraud statistics of each of the seven entity values.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
         FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
lab AS (SELECT *,
  CASE WHEN trim(fraud_ind, E' \t') IN ('1', 'true', 'True', 'TRUE')
    OR (regexp_full_match(trim(fraud_ind, E' \t'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(fraud_ind, E' \t') AS DOUBLE) = 1)
    THEN 1 ELSE 0 END AS label,
  CASE WHEN regexp_full_match(trim(CAST(trx_date AS VARCHAR), E' \t\r\n'), '[0-9]{8}') THEN TRY_CAST(try_strptime(CAST(trx_date AS VARCHAR), '%Y%m%d') AS DATE) END AS tdate
  FROM kept),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY tdate ASC NULLS LAST, rt_frd_jump_key ASC) AS rank_in_class,
  count(*) OVER (PARTITION BY label) AS n FROM lab),
ts AS (SELECT *, CASE WHEN rank_in_class <= floor(0.7 * n) THEN 'train'
   WHEN rank_in_class <= floor(0.7 * n) + floor(0.15 * n) THEN 'validation' ELSE 'test' END AS split FROM ranked)
,
lg AS (SELECT correlative_no, label, split, 'customer_no' AS entity, customer_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'account_no' AS entity, account_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'destination_account_no' AS entity, destination_account_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'device_hash_no' AS entity, device_hash_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'connection_ip_no' AS entity, connection_ip_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'phone_cell_no' AS entity, phone_cell_no AS value FROM ts UNION ALL SELECT correlative_no, label, split, 'email_line' AS entity, email_line AS value FROM ts),
st AS (SELECT entity, value, count(*) FILTER (WHERE label = 1) AS fraud_count, count(*) AS total_count,
  (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS fraud_rate FROM lg WHERE split = 'train' GROUP BY entity, value),
per AS (SELECT l.correlative_no, l.split, l.label, l.entity, count(*) OVER (PARTITION BY l.entity, l.split, l.value) AS freq,
  coalesce(s.fraud_count, 0) AS fraud_count, coalesce(s.total_count, 0) AS total_count, coalesce(s.fraud_rate, 0.0) AS fraud_rate
  FROM lg l LEFT JOIN st s ON s.entity = l.entity AND s.value IS NOT DISTINCT FROM l.value)
SELECT correlative_no, any_value(split) AS split, any_value(label) AS label,
  any_value(freq) FILTER (WHERE entity = 'customer_no') AS customer_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'customer_no') AS customer_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'customer_no') AS customer_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'customer_no') AS customer_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'account_no') AS account_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'account_no') AS account_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'account_no') AS account_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'account_no') AS account_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'destination_account_no') AS destination_account_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'destination_account_no') AS destination_account_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'destination_account_no') AS destination_account_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'destination_account_no') AS destination_account_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'device_hash_no') AS device_hash_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'device_hash_no') AS device_hash_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'device_hash_no') AS device_hash_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'device_hash_no') AS device_hash_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'connection_ip_no') AS connection_ip_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'connection_ip_no') AS connection_ip_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'connection_ip_no') AS connection_ip_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'connection_ip_no') AS connection_ip_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'phone_cell_no') AS phone_cell_no_freq, any_value(fraud_count) FILTER (WHERE entity = 'phone_cell_no') AS phone_cell_no_fraud_count, any_value(total_count) FILTER (WHERE entity = 'phone_cell_no') AS phone_cell_no_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'phone_cell_no') AS phone_cell_no_fraud_rate,
  any_value(freq) FILTER (WHERE entity = 'email_line') AS email_line_freq, any_value(fraud_count) FILTER (WHERE entity = 'email_line') AS email_line_fraud_count, any_value(total_count) FILTER (WHERE entity = 'email_line') AS email_line_total_count, any_value(fraud_rate) FILTER (WHERE entity = 'email_line') AS email_line_fraud_rate
FROM per GROUP BY correlative_no
