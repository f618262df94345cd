-- label_top_risk: the riskiest round(n x 0.000037) transactions labelled 1.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH kept AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isnan(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) AND NOT isinf(TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(trx_total_amt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS amount, CASE WHEN regexp_full_match(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.0*)?') THEN CAST(split_part(regexp_replace(CAST(trx_hour AS VARCHAR), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '.', 1) AS BIGINT) END AS hour, CASE WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(regexp_replace(trx_dt, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '%Y/%m/%d %H:%M') END AS tdt FROM (
  SELECT *, row_number() OVER (PARTITION BY correlative_no ORDER BY rt_frd_jump_key DESC) AS kn
  FROM bank_transactions WHERE correlative_no IS NOT NULL) WHERE kn = 1),
fs AS (SELECT correlative_no, customer_no, CASE WHEN customer_no IS NULL OR device_hash_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, device_hash_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_device, CASE WHEN customer_no IS NULL OR connection_ip_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, connection_ip_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_ip,
  CASE WHEN customer_no IS NULL OR destination_account_no IS NULL THEN NULL WHEN count(*) OVER (PARTITION BY customer_no, destination_account_no ORDER BY tdt ASC NULLS LAST, rt_frd_jump_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 THEN 1 ELSE 0 END AS new_destination FROM kept),
pe AS (SELECT k.correlative_no, c.home_country_cd, c.customer_segment_name AS customer_segment, d.dst_country_cd, d.dst_risk_rating,
  CASE WHEN c.home_country_cd IS NOT NULL AND d.dst_country_cd IS NOT NULL THEN CASE WHEN c.home_country_cd <> d.dst_country_cd THEN 'INTERNATIONAL' ELSE 'LOCAL' END END AS scope
  FROM kept k LEFT JOIN customer_profiles c ON c.customer_no = k.customer_no LEFT JOIN destination_accounts d ON d.destination_account_no = k.destination_account_no),
z AS (SELECT k.correlative_no, k.rt_frd_jump_key,
  CASE WHEN k.amount IS NOT NULL AND k.amount > -1 THEN
    0.7 * (ln(1 + k.amount) - 9) + 0.4 * coalesce(f.new_device, 0) + 0.3 * coalesce(f.new_ip, 0) + 0.3 * coalesce(f.new_destination, 0)
    + 0.5 * CASE WHEN k.hour < 6 OR k.hour >= 23 THEN 1 ELSE 0 END + 0.6 * CASE WHEN p.scope = 'INTERNATIONAL' THEN 1 ELSE 0 END
    + 0.7 * (coalesce(p.dst_risk_rating, 0.5) - 0.5) + ln(0.000037 / (1 - 0.000037)) END AS z
  FROM kept k JOIN fs f USING (correlative_no) JOIN pe p USING (correlative_no))
, r AS (SELECT *, 1 / (1 + exp(-z)) AS risk FROM z WHERE z IS NOT NULL),
m AS (SELECT least(count(*), greatest(1, round_even(count(*) * 0.000037, 0)))::BIGINT AS m FROM r),
o AS (SELECT *, row_number() OVER (ORDER BY risk DESC, rt_frd_jump_key ASC) AS risk_rank FROM r)
SELECT correlative_no, risk, risk_rank, CASE WHEN risk_rank <= (SELECT m FROM m) THEN 1 ELSE 0 END AS label FROM o
