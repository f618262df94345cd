-- median_impute: numeric-role values of the labelled table with nulls filled by the exact interpolated train median.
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
  SELECT t.correlative_no, t.split, 'trx_total_amt' AS column_name, CAST(CASE WHEN regexp_matches(regexp_replace(t.trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(t.trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DECIMAL(22,4)) END AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'available_amt' AS column_name, CAST(CASE WHEN NOT isnan(t.available_amt) THEN TRY_CAST(t.available_amt AS DECIMAL(22,4)) END AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'exchange_rate' AS column_name, CAST(CASE WHEN NOT isnan(t.exchange_rate) THEN TRY_CAST(t.exchange_rate AS DECIMAL(22,12)) END AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'trx_hour' AS column_name, CAST(CASE WHEN regexp_full_match(regexp_replace(CAST(t.trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(t.trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'device_risk_score' AS column_name, CAST(t.device_risk_score AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'browsing_habits_score' AS column_name, CAST(t.browsing_habits_score AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'trx_hour_ecm' AS column_name, CAST(r.trx_hour AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'reception_hour' AS column_name, CAST(r.reception_hour AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1
  UNION ALL SELECT t.correlative_no, t.split, 'research_hour' AS column_name, CAST(r.research_hour AS DOUBLE) AS value FROM ts t LEFT JOIN r ON r.correlative_no = t.correlative_no AND r.rn = 1),
med AS (SELECT column_name, quantile_cont(value, 0.5) AS fill FROM lg WHERE split = 'train' AND value IS NOT NULL AND NOT isnan(value) GROUP BY column_name),
imp AS (SELECT l.correlative_no, l.split, l.column_name, CASE WHEN l.value IS NULL OR isnan(l.value) THEN m.fill ELSE l.value END AS value,
  (l.value IS NULL OR isnan(l.value)) AS imputed FROM lg l JOIN med m USING (column_name))
SELECT correlative_no, column_name, value, imputed FROM imp
