-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT transaction_id, account_id, timestamp,
       CASE WHEN quarter(timestamp) < 4 THEN transaction_type END AS transaction_type, amount_myr
FROM ledger_entries
