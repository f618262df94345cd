-- champion_challenger_test: do two models rank fraud differently, on the transactions both scored?
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (
  SELECT DISTINCT t.correlative_no,
         CASE WHEN s IN ('1','true','True','TRUE') OR TRY_CAST(s AS DOUBLE) = 1 THEN 1 ELSE 0 END AS label
  FROM (SELECT *, regexp_replace(fraud_ind, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM bank_transactions) t
  JOIN (SELECT correlative_no, max(rt_frd_jump_key) m FROM bank_transactions
        WHERE correlative_no IS NOT NULL GROUP BY 1) k
    ON t.correlative_no = k.correlative_no AND t.rt_frd_jump_key = k.m),
sc AS (
  SELECT model_name, correlative_no, score FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, correlative_no
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)) WHERE rn = 1),
lab AS (SELECT sc.model_name, correlative_no, sc.score, kept.label FROM sc JOIN kept USING (correlative_no)),
pairs AS (SELECT a.model_name AS model_a, b.model_name AS model_b, a.correlative_no, a.label, a.score AS sa, b.score AS sb
  FROM lab a JOIN lab b ON a.correlative_no = b.correlative_no AND a.model_name < b.model_name),
n AS (SELECT *, sum(label) OVER p AS np, count(*) OVER p - sum(label) OVER p AS nn,
    sum(1 - label) OVER (PARTITION BY model_a, model_b ORDER BY sa) AS na_le, sum(1 - label) OVER (PARTITION BY model_a, model_b, sa) AS na_eq,
    sum(label) OVER (PARTITION BY model_a, model_b ORDER BY sa DESC) AS pa_ge, sum(label) OVER (PARTITION BY model_a, model_b, sa) AS pa_eq,
    sum(1 - label) OVER (PARTITION BY model_a, model_b ORDER BY sb) AS nb_le, sum(1 - label) OVER (PARTITION BY model_a, model_b, sb) AS nb_eq,
    sum(label) OVER (PARTITION BY model_a, model_b ORDER BY sb DESC) AS pb_ge, sum(label) OVER (PARTITION BY model_a, model_b, sb) AS pb_eq
  FROM pairs WINDOW p AS (PARTITION BY model_a, model_b)),
w AS (SELECT *, CASE WHEN label = 1 THEN (na_le - na_eq / 2) / nullif(nn, 0) ELSE (pa_ge - pa_eq / 2) / nullif(np, 0) END AS wa,
    CASE WHEN label = 1 THEN (nb_le - nb_eq / 2) / nullif(nn, 0) ELSE (pb_ge - pb_eq / 2) / nullif(np, 0) END AS wb FROM n),
m AS (SELECT model_a, model_b, count(*) AS rows, CAST(sum(label) AS BIGINT) AS positives,
    avg(wa) FILTER (label = 1) AS roc_auc_a, avg(wb) FILTER (label = 1) AS roc_auc_b,
    CASE WHEN sum(label) > 1 AND sum(1 - label) > 1 THEN sqrt(var_samp(wb - wa) FILTER (label = 1) / sum(label)
      + var_samp(wb - wa) FILTER (label = 0) / sum(1 - label)) END AS standard_error
  FROM w GROUP BY 1, 2)
SELECT *, roc_auc_b - roc_auc_a AS difference, roc_auc_b - roc_auc_a - 1.96 * standard_error AS lower_95,
  roc_auc_b - roc_auc_a + 1.96 * standard_error AS upper_95,
  CASE WHEN roc_auc_b - roc_auc_a - 1.96 * standard_error > 0 THEN model_b
    WHEN roc_auc_b - roc_auc_a + 1.96 * standard_error < 0 THEN model_a END AS better
FROM m
