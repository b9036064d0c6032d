-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT *, CAST(NULL AS VARCHAR) AS injected_label FROM auth_logs
UNION ALL
SELECT -(i + 1) AS login_id,
       TIMESTAMP '2024-10-03 14:00:00' + to_seconds(i * 3) AS timestamp,
       TIMESTAMP '2024-10-03 14:00:00' + to_seconds(i * 3) AS received_at,
       'USR-00000011', '203.0.113.250', 55.7558, 37.6173, 'Russia', 'Moscow', 'python-requests/2.26.0',
       'Failed', 'Brute Force'
FROM range(35) r(i)
