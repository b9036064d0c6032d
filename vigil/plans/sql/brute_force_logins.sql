-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH c AS (
    SELECT ip_address, count(*) AS failure_count
    FROM auth_logs
    WHERE login_status = 'Failed' AND ip_address IS NOT NULL
    GROUP BY ip_address
    HAVING count(*) > 15
)
SELECT a.login_id, a.timestamp, a.user_id, a.ip_address, a.country, a.city, a.user_agent, c.failure_count
FROM auth_logs a JOIN c ON a.ip_address = c.ip_address
WHERE a.login_status = 'Failed'
