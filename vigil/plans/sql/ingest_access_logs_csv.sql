-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT * FROM access_logs
