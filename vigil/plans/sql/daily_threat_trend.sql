-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH a AS (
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
),
i AS (
    WITH enriched AS (
        SELECT a.access_id, a.timestamp, a.received_at, a.employee_id, a.system_accessed, a.action,
               a.bytes_transferred, r.name, r.department, r.role, r.shift_start_hour, r.shift_end_hour,
               r.risk_tier, CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
        FROM access_logs a
        LEFT JOIN hr_roster r ON a.employee_id = r.employee_id
    ),
    t AS (
        SELECT * FROM enriched WHERE action IN ('Download', 'Export') AND employee_id IS NOT NULL
    ),
    med AS (
        SELECT employee_id, quantile_cont(bytes_transferred::DOUBLE, 0.5) AS m FROM t GROUP BY employee_id
    ),
    mad AS (
        SELECT t.employee_id, quantile_cont(abs(t.bytes_transferred - med.m), 0.5) AS d
        FROM t JOIN med USING (employee_id)
        GROUP BY t.employee_id
    ),
    scored AS (
        SELECT e.*,
               (0.6745 * (e.bytes_transferred - med.m))
                 / (CASE WHEN mad.d IS NULL OR mad.d = 0 THEN 1e9 ELSE mad.d END) AS score
        FROM enriched e
        LEFT JOIN med ON e.employee_id = med.employee_id
        LEFT JOIN mad ON e.employee_id = mad.employee_id
    )
    SELECT access_id, timestamp, received_at, employee_id, system_accessed, action, bytes_transferred,
           name, department, role, shift_start_hour, shift_end_hour, risk_tier, hour_of_day,
           CASE
             WHEN action IN ('Download', 'Export') AND bytes_transferred > 1e9
                  AND (hour_of_day < shift_start_hour OR hour_of_day >= shift_end_hour)
               THEN 'Midnight Exfiltration'
             WHEN action IN ('Download', 'Export') AND employee_id IS NOT NULL
                  AND bytes_transferred > 1e8 AND score > 3.5
               THEN 'Volume Anomaly (Slow Leak)'
             ELSE 'None'
           END AS flagged_threat
    FROM scored
),
u AS (
    SELECT 'auth' AS source, CAST(timestamp AS DATE) AS event_date, flagged_threat AS label FROM a
    UNION ALL SELECT 'insider', CAST(timestamp AS DATE), flagged_threat FROM i
)
SELECT source, event_date, label, count(*) AS rows FROM u WHERE label <> 'None'
GROUP BY source, event_date, label
