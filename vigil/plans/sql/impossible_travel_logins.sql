-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH clean AS (
    SELECT *,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat_c,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon_c
    FROM auth_logs
    WHERE login_status = 'Success' AND user_id IS NOT NULL
),
s AS (
    SELECT *,
           lag(timestamp) OVER w AS prev_timestamp,
           lag(latitude) OVER w AS prev_latitude,
           lag(longitude) OVER w AS prev_longitude,
           lag(lat_c) OVER w AS p_lat,
           lag(lon_c) OVER w AS p_lon
    FROM clean
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY timestamp ASC NULLS LAST, lat_c ASC NULLS LAST, lon_c ASC NULLS LAST,
                          ip_address ASC NULLS LAST, login_id ASC NULLS LAST)
),
m AS (
    SELECT *,
           date_diff('microsecond', prev_timestamp, timestamp) / 3600000000.0 AS hours,
           pow(sin((radians(lat_c) - radians(p_lat)) / 2), 2)
             + cos(radians(p_lat)) * cos(radians(lat_c)) * pow(sin((radians(lon_c) - radians(p_lon)) / 2), 2) AS a
    FROM s
),
t AS (
    SELECT *, 2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km
    FROM m
),
v AS (
    SELECT *, distance_km / (hours + 0.0001) AS speed_kmh FROM t
)
SELECT login_id, user_id, timestamp, prev_timestamp, city, country, distance_km, speed_kmh
FROM v
WHERE p_lat IS NOT NULL AND speed_kmh > 1000
