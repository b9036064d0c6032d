-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT account_id, max(timestamp) AS last_timestamp, count(transaction_id) AS frequency_count,
       CAST(coalesce(sum(amount_myr), 0) AS DOUBLE) AS lifetime_value_myr
FROM ledger_entries
WHERE account_id IS NOT NULL
GROUP BY account_id
