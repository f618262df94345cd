-- coerce_hours: transaction and case closing hour text as integers; non-integral text is null.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH b AS (
  SELECT 'bank_transactions' AS source, rt_frd_jump_key AS id, CAST(trx_hour AS VARCHAR) AS raw FROM bank_transactions
  UNION ALL SELECT 'case_outcomes', case_id, CAST(closing_hour AS VARCHAR) FROM case_outcomes)
SELECT source, id, raw,
  CASE WHEN regexp_full_match(trim(raw, E' \t\r\n'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(trim(raw, E' \t\r\n'), '.', 1) AS BIGINT) END AS hour
FROM b
