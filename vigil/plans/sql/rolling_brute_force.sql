-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH f AS (
    SELECT login_id, ip_address, user_id, timestamp,
           epoch_us(timestamp) AS t
    FROM auth_logs
    WHERE login_status = 'Failed' AND ip_address IS NOT NULL AND timestamp IS NOT NULL
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address ORDER BY t
                             RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS failures_5m
    FROM f
)
SELECT login_id, ip_address, user_id, timestamp, failures_5m FROM c WHERE failures_5m > 15
