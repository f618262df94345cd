-- class_balance_report: rows, positives, negatives and positive rate per temporal split and overall.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH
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
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
  (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS positive_rate FROM ts GROUP BY split
UNION ALL
SELECT 'all', count(*), count(*) FILTER (WHERE label = 1), count(*) FILTER (WHERE label = 0), (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) FROM ts
