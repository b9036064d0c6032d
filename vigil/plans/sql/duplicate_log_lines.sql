-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT 'auth_logs' AS source, login_id AS line_id, count(*) AS copies,
       count(DISTINCT (login_id, timestamp, received_at, user_id, ip_address, latitude, longitude, country, city,
                       user_agent, login_status)) = 1 AS identical
FROM auth_logs WHERE login_id IS NOT NULL
GROUP BY login_id HAVING count(*) > 1
UNION ALL
SELECT 'access_logs', access_id, count(*),
       count(DISTINCT (access_id, timestamp, received_at, employee_id, system_accessed, action,
                       bytes_transferred)) = 1
FROM access_logs WHERE access_id IS NOT NULL
GROUP BY access_id HAVING count(*) > 1
