-- transactions_incremental_upsert: the latest delivered version of each transaction key and the rows received for it.
-- Stated over the raw tables, registered as views under their names (DuckDB).
WITH k AS (
  SELECT correlative_no, max(rt_frd_jump_key) AS m, count(*) AS versions
  FROM bank_transactions WHERE correlative_no IS NOT NULL GROUP BY correlative_no)
SELECT DISTINCT t.correlative_no, t.rt_frd_jump_key, t.fraud_ind, t.customer_no, t.trx_total_amt, t.ingested_at, k.versions
FROM bank_transactions t JOIN k ON t.correlative_no = k.correlative_no AND t.rt_frd_jump_key = k.m
