-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT account_id, count(*) AS entries,
       CAST(coalesce(sum(amount_myr), 0) AS DECIMAL(38, 2)) AS amount_total,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ledger_entries l
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_profiles p WHERE p.account_id = l.account_id)
GROUP BY account_id
