-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT login_id, timestamp, received_at, user_id, ip_address,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       country, city, user_agent, login_status
FROM auth_logs
