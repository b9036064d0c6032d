-- Login rows labelled Brute Force / Impossible Travel / None, written for DuckDB
-- over a view named auth_logs.  Used by the tests as an independent statement of
-- the rules.
WITH hot AS (
    SELECT ip_address
    FROM auth_logs
    WHERE login_status = 'Failed' AND ip_address IS NOT NULL
    GROUP BY ip_address
    HAVING count(*) > 15
),
clean AS (
    SELECT *,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat_c,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon_c
    FROM auth_logs
),
succ AS (
    SELECT *,
           lag(timestamp) OVER w AS p_ts,
           lag(lat_c) OVER w AS p_lat,
           lag(lon_c) OVER w AS p_lon
    FROM clean
    WHERE login_status = 'Success' AND user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY timestamp ASC NULLS LAST, lat_c ASC NULLS LAST, lon_c ASC NULLS LAST,
                          ip_address ASC NULLS LAST, login_id ASC NULLS LAST)
),
succ_m AS (
    SELECT *,
           date_diff('microsecond', p_ts, timestamp) / 3600000000.0 AS hours,
           least_a AS a
    FROM (
        SELECT *,
               pow(sin((radians(lat_c) - radians(p_lat)) / 2), 2)
               + cos(radians(p_lat)) * cos(radians(lat_c)) * pow(sin((radians(lon_c) - radians(p_lon)) / 2), 2) AS least_a
        FROM succ
    )
),
succ_l AS (
    SELECT login_id, timestamp, received_at, user_id, ip_address, latitude, longitude, country, city,
           user_agent, login_status,
           CASE WHEN p_lat IS NOT NULL
                 AND (2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END))) / (hours + 0.0001) > 1000
                THEN 'Impossible Travel' ELSE 'None' END AS flagged_threat
    FROM succ_m
),
other AS (
    SELECT login_id, timestamp, received_at, user_id, ip_address, latitude, longitude, country, city,
           user_agent, login_status,
           CASE WHEN login_status = 'Failed' AND ip_address IN (SELECT ip_address FROM hot)
                THEN 'Brute Force' ELSE 'None' END AS flagged_threat
    FROM auth_logs
    WHERE NOT (coalesce(login_status = 'Success', false) AND user_id IS NOT NULL)
)
SELECT * FROM succ_l
UNION ALL
SELECT * FROM other
