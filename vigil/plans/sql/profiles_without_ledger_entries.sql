-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT p.*
FROM customer_profiles p
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE l.account_id = p.account_id)
