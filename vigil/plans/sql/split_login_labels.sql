-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT a.*, l.threat_type
FROM auth_logs a LEFT JOIN login_labels l ON a.login_id = l.login_id
