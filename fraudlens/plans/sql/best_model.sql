-- best_model: the model with the highest test ROC AUC.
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
  FROM sc s JOIN thr t USING (model_name) WHERE s.split IN ('validation', 'test')),
per AS (SELECT model_name, split, score AS t, count(*) FILTER (WHERE label = 1) AS tp1, count(*) FILTER (WHERE label = 0) AS fp1 FROM ad GROUP BY ALL),
cum AS (SELECT *, sum(tp1) OVER w AS tp, sum(fp1) OVER w AS fp FROM per
   WINDOW w AS (PARTITION BY model_name, split ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
tot AS (SELECT model_name, split, count(*) AS nrows, count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg FROM ad GROUP BY ALL),
rk AS (SELECT c.model_name, c.split,
   CASE WHEN any_value(x.npos) > 0 AND any_value(x.nneg) > 0 THEN sum(c.fp1 * ((c.tp - c.tp1) + c.tp1 / 2.0)) / (any_value(x.npos) * any_value(x.nneg)) END AS auc_neg_above,
   CASE WHEN any_value(x.npos) > 0 THEN sum((c.tp1::DOUBLE / x.npos) * (c.tp::DOUBLE / (c.tp + c.fp))) END AS ap
   FROM cum c JOIN tot x USING (model_name, split) GROUP BY c.model_name, c.split),
ops AS (SELECT model_name, split, any_value(threshold) AS threshold,
  count(*) FILTER (WHERE flagged = 1 AND label = 1) AS tp, count(*) FILTER (WHERE flagged = 1 AND label = 0) AS fp,
  count(*) FILTER (WHERE flagged = 0 AND label = 1) AS fn, count(*) FILTER (WHERE flagged = 0 AND label = 0) AS tn FROM ad GROUP BY ALL),
ordered AS (SELECT model_name, split, label, row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, correlative_no ASC) AS pos FROM ad),
top AS (SELECT o.model_name, o.split, count(*) FILTER (WHERE o.label = 1) AS hits, any_value(greatest(1, floor(x.nrows * 0.01))::BIGINT) AS k
  FROM ordered o JOIN tot x USING (model_name, split) WHERE o.pos <= greatest(1, floor(x.nrows * 0.01)) GROUP BY ALL),
report AS (
SELECT x.model_name, x.split, x.nrows AS rows, x.npos AS positives, r.auc_neg_above AS roc_auc, r.ap AS average_precision,
  'alert_rate' AS strategy, o.threshold, o.tp, o.fp, o.fn, o.tn,
  CASE WHEN o.tp + o.fp > 0 THEN o.tp::DOUBLE / (o.tp + o.fp) ELSE 0 END AS precision,
  CASE WHEN o.tp + o.fn > 0 THEN o.tp::DOUBLE / (o.tp + o.fn) ELSE 0 END AS recall,
  t.hits::DOUBLE / t.k AS precision_at_1pct, CASE WHEN x.npos > 0 THEN t.hits::DOUBLE / x.npos ELSE 0 END AS recall_at_1pct
FROM tot x JOIN rk r USING (model_name, split) JOIN ops o USING (model_name, split) JOIN top t USING (model_name, split))
SELECT model_name, roc_auc AS test_roc_auc, average_precision AS test_average_precision FROM report
WHERE split = 'test' ORDER BY roc_auc DESC NULLS LAST, model_name ASC LIMIT 1
