-- derived_attributes: email domain, region code, client class and destination score per transaction.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
pe AS (SELECT k.correlative_no, c.home_country_cd, c.customer_segment_name AS customer_segment, d.dst_country_cd, d.dst_risk_rating,
  CASE WHEN c.home_country_cd IS NOT NULL AND d.dst_country_cd IS NOT NULL THEN CASE WHEN c.home_country_cd <> d.dst_country_cd THEN 'INTERNATIONAL' ELSE 'LOCAL' END END AS scope
  FROM kept k LEFT JOIN customer_profiles c ON c.customer_no = k.customer_no LEFT JOIN destination_accounts d ON d.destination_account_no = k.destination_account_no)
SELECT k.correlative_no,
  CASE WHEN strpos(k.email_line, '@') > 0 THEN substr(k.email_line, strpos(k.email_line, '@') + 1) END AS email_domain,
  CASE WHEN p.home_country_cd IS NOT NULL AND k.city_or_location_name IS NOT NULL THEN p.home_country_cd || '-' || upper(substr(k.city_or_location_name, 1, 3)) END AS region_cd,
  CASE WHEN p.customer_segment = 'Corporate' THEN 'CORP' ELSE 'RET' END AS client_class,
  CAST(floor(40 + 50 * p.dst_risk_rating) AS BIGINT) AS dst_score
FROM kept k JOIN pe p USING (correlative_no)
