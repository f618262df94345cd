-- label_from_outcome: label from the chosen case outcome text: 1 when it contains FRAUD in any case.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(closing_date, E' \t\r\n'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(trim(closing_date, E' \t\r\n'), '%Y-%m-%d %H:%M:%S') END AS cd
  FROM case_outcomes WHERE correlative_no IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY (cd IS NULL) DESC, cd DESC, case_id DESC) AS rn FROM c),
k AS (SELECT DISTINCT correlative_no FROM bank_transactions WHERE correlative_no IS NOT NULL)
SELECT k.correlative_no, r.case_id, r.result_type_cd,
  CASE WHEN upper(r.result_type_cd) LIKE '%FRAUD%' THEN 1 ELSE 0 END AS label
FROM k LEFT JOIN r ON r.correlative_no = k.correlative_no AND r.rn = 1
