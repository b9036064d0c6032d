-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT ip_address, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end, count(*) AS failures
FROM auth_logs
WHERE login_status = 'Failed' AND ip_address IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 15
