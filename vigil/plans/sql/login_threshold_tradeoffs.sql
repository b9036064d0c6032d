-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH clean AS (
    SELECT *,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat_c,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon_c
    FROM past_logins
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
),
f AS (SELECT * FROM past_logins WHERE login_status = 'Failed' AND ip_address IS NOT NULL),
x AS (
    SELECT 'failures_total' AS measure, 'Brute Force' AS label, count(*) OVER (PARTITION BY ip_address) AS value, threat_type
    FROM f
    UNION ALL
    SELECT 'failures_5m', 'Brute Force',
           count(*) OVER (PARTITION BY ip_address ORDER BY epoch_us(timestamp) RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
           threat_type
    FROM f WHERE timestamp IS NOT NULL
    UNION ALL
    SELECT 'speed_kmh', 'Impossible Travel', floor(speed_kmh)::BIGINT, threat_type FROM v WHERE speed_kmh IS NOT NULL
),
h AS (SELECT measure, label, value, count(*) AS n, count(*) FILTER (threat_type = label) AS hits FROM x GROUP BY ALL),
c AS (
    SELECT measure, label, value AS threshold, coalesce(sum(n) OVER up, 0)::BIGINT AS flagged,
           coalesce(sum(hits) OVER up, 0)::BIGINT AS caught
    FROM h
    WINDOW up AS (PARTITION BY measure ORDER BY value DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
a AS (SELECT c.*, (SELECT count(*) FROM past_logins WHERE threat_type = label) AS attacks FROM c)
SELECT measure, threshold, flagged, caught, attacks, caught / nullif(flagged, 0) AS precision, caught / nullif(attacks, 0) AS recall
FROM a
