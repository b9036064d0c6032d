-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT ip_address, count(*) AS failure_count, count(DISTINCT user_id) AS distinct_users
FROM auth_logs
WHERE login_status = 'Failed' AND ip_address IS NOT NULL
GROUP BY ip_address
HAVING count(*) > 15
