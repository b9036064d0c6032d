-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT 'flagged_logins' AS table_name, count(*) AS rows FROM auth_logs
UNION ALL
SELECT 'flagged_accesses', count(*) FROM access_logs a LEFT JOIN hr_roster r ON a.employee_id = r.employee_id
UNION ALL
SELECT 'rfm_master', count(*)
FROM (SELECT DISTINCT account_id FROM ledger_entries WHERE account_id IS NOT NULL) m
LEFT JOIN customer_profiles p ON m.account_id = p.account_id
