-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH f AS (
    SELECT login_id, ip_address, user_id, timestamp FROM auth_logs
    WHERE login_status = 'Failed' AND ip_address IS NOT NULL AND timestamp IS NOT NULL
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY timestamp
                             RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS n
    FROM f
)
SELECT login_id, ip_address, user_id, timestamp FROM c WHERE n > 15
