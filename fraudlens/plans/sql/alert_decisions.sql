-- alert_decisions: per model, the 2% validation alert threshold and the flag of every validation and test row.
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
sc AS (SELECT s.model_name, s.correlative_no, t.split, s.score, t.label, s.scored_at, s.score_id
  FROM model_scores s JOIN ts t ON t.correlative_no = s.correlative_no
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
vn AS (SELECT model_name, greatest(1, floor(count(*) * 0.02))::BIGINT AS k FROM sc WHERE split = 'validation' GROUP BY model_name),
vo AS (SELECT model_name, score, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS pos FROM sc WHERE split = 'validation'),
thr AS (SELECT v.model_name, o.score AS threshold FROM vn v JOIN vo o ON o.model_name = v.model_name AND o.pos = v.k),
ad AS (SELECT s.model_name, s.correlative_no, s.split, s.score, s.label, t.threshold, CASE WHEN s.score >= t.threshold THEN 1 ELSE 0 END AS flagged
  FROM sc s JOIN thr t USING (model_name) WHERE s.split IN ('validation', 'test'))
SELECT * FROM ad
