-- pr_curve: precision and recall per model at every distinct score, plus the flag-nothing point.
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
sc0 AS (SELECT s.model_name, s.correlative_no, s.score, l.label,
   row_number() OVER (PARTITION BY s.model_name, s.correlative_no ORDER BY s.scored_at DESC, s.score_id DESC) AS rn
   FROM model_scores s JOIN lab l ON l.correlative_no = s.correlative_no
   WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
sc AS (SELECT model_name, correlative_no, score, label FROM sc0 WHERE rn = 1),
tot AS (SELECT model_name, count(*) AS nrows, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg FROM sc GROUP BY model_name),
per AS (SELECT model_name, score AS t, count(*) FILTER (WHERE label = 1) AS tp1, count(*) FILTER (WHERE label = 0) AS fp1 FROM sc GROUP BY model_name, score),
cum AS (SELECT p.model_name, p.t, sum(tp1) OVER w AS tp, sum(fp1) OVER w AS fp FROM per p
   WINDOW w AS (PARTITION BY model_name ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT c.model_name, c.t, c.tp::BIGINT AS tp, c.fp::BIGINT AS fp, x.nrows, x.npos, x.nneg,
   c.tp::DOUBLE / (c.tp + c.fp) AS prec, CASE WHEN x.npos > 0 THEN c.tp::DOUBLE / x.npos END AS rec
   FROM cum c JOIN tot x USING (model_name))
SELECT model_name, t AS threshold, tp, fp, prec AS precision, rec AS recall FROM pts
UNION ALL SELECT model_name, NULL, 0, 0, 1.0, 0.0 FROM tot
