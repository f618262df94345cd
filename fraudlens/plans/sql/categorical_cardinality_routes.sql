-- categorical_cardinality_routes: exact distinct train values per categorical column of the labelled table and its one-hot, target or drop route.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(closing_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(trim(closing_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS cd
  FROM case_outcomes WHERE correlative_no IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY (cd IS NULL) DESC, cd DESC, case_id DESC) AS rn FROM c),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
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
lg AS (
  SELECT t.correlative_no, t.label, t.split, 'currency_cd' AS column_name, t.currency_cd AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'trx_origin_cd' AS column_name, t.trx_origin_cd AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'ip_country_cd' AS column_name, t.ip_country_cd AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'customer_segment_name' AS column_name, t.customer_segment_name AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'os_name' AS column_name, t.os_name AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'city_or_location_name' AS column_name, t.city_or_location_name AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'destination_entity_name' AS column_name, t.destination_entity_name AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'response_auth_3_ind' AS column_name, t.response_auth_3_ind AS value FROM ts t
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'trx_ind', r.trx_ind FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'alert_conditions_text', r.alert_conditions_text FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'correction_ind', r.correction_ind FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.label, t.split, 'gender_alert_ind', r.gender_alert_ind FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1),
names AS (SELECT 'currency_cd' AS column_name UNION ALL SELECT 'trx_origin_cd' AS column_name UNION ALL SELECT 'ip_country_cd' AS column_name UNION ALL SELECT 'customer_segment_name' AS column_name UNION ALL SELECT 'os_name' AS column_name UNION ALL SELECT 'city_or_location_name' AS column_name UNION ALL SELECT 'destination_entity_name' AS column_name UNION ALL SELECT 'response_auth_3_ind' AS column_name UNION ALL SELECT 'trx_ind' AS column_name UNION ALL SELECT 'alert_conditions_text' AS column_name UNION ALL SELECT 'correction_ind' AS column_name UNION ALL SELECT 'gender_alert_ind' AS column_name),
dv AS (SELECT column_name, count(DISTINCT value) AS d FROM lg WHERE split = 'train' GROUP BY column_name),
routes AS (SELECT n.column_name, coalesce(dv.d, 0) AS distinct_values,
  CASE WHEN coalesce(dv.d, 0) < 50 THEN 'low' WHEN coalesce(dv.d, 0) < 500 THEN 'medium' ELSE 'high' END AS level
  FROM names n LEFT JOIN dv USING (column_name)),
rt AS (SELECT *, CASE WHEN level = 'low' THEN 'one_hot' WHEN column_name IN ('city_or_location_name', 'ip_country_cd', 'currency_cd', 'trx_origin_cd', 'os_name', 'customer_segment_name', 'destination_entity_name') THEN 'target' ELSE 'drop' END AS route FROM routes)
SELECT column_name, distinct_values, level, route FROM rt
