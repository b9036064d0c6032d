-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT 'auth_logs' AS source, count(*) AS rows, count(timestamp) AS timed_rows,
       count(*) FILTER (WHERE date_diff('microsecond', timestamp, received_at) > 3600000000) AS late_rows,
       CAST(floor(max(date_diff('microsecond', timestamp, received_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM auth_logs
UNION ALL
SELECT 'access_logs', count(*), count(timestamp),
       count(*) FILTER (WHERE date_diff('microsecond', timestamp, received_at) > 3600000000),
       CAST(floor(max(date_diff('microsecond', timestamp, received_at)) / 1000000.0) AS BIGINT)
FROM access_logs
