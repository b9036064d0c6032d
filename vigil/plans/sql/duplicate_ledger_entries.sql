-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT transaction_id, account_id, timestamp, transaction_type, amount_myr, count(*) AS copies
FROM ledger_entries
GROUP BY ALL
HAVING count(*) > 1
