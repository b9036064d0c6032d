-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT max(timestamp) AS latest_timestamp, max(timestamp) + INTERVAL 1 DAY AS as_of FROM ledger_entries
