-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH p AS (
    SELECT latitude, longitude, country, city, timestamp, login_id, list_reduce(list_prepend(0::BIGINT, string_split(ip_address, '.')::BIGINT[]), lambda a, b: a * 256 + b) AS number
    FROM past_logins
    WHERE regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
      AND NOT isnan(latitude) AND NOT isnan(longitude)
),
s AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY timestamp DESC NULLS LAST, login_id DESC NULLS LAST) = 1
),
a AS (
    SELECT ip_address, list_reduce(list_prepend(0::BIGINT, string_split(ip_address, '.')::BIGINT[]), lambda a, b: a * 256 + b) AS number
    FROM (SELECT DISTINCT ip_address FROM auth_logs)
    WHERE regexp_full_match(ip_address, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
),
g AS (
    SELECT a.ip_address, s.latitude, s.longitude, s.country, s.city
    FROM a ASOF JOIN s ON a.number >= s.number
    WHERE a.number // 16777216 = s.number // 16777216
)
SELECT l.login_id, l.ip_address, g.latitude, g.longitude, g.country, g.city
FROM auth_logs l LEFT JOIN g USING (ip_address)
