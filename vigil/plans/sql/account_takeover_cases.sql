-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH logs AS (
    SELECT ip_address, user_id, timestamp, login_status FROM auth_logs
    UNION ALL SELECT ip_address, user_id, timestamp, login_status FROM past_logins
),
f AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY ip_address ORDER BY timestamp) AS before
    FROM logs WHERE login_status = 'Failed' AND ip_address IS NOT NULL AND timestamp IS NOT NULL
),
r AS (
    SELECT *, sum(CASE WHEN before IS NULL OR timestamp > before + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip_address ORDER BY timestamp, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run
    FROM f
),
attacks AS (
    SELECT ip_address, run, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS attack_failures
    FROM r GROUP BY ALL HAVING count(*) > 15
),
cases AS (
    SELECT ip_address, started_at, ended_at, attack_failures, user_id, count(*) AS user_failures, min(timestamp) AS first
    FROM r JOIN attacks USING (ip_address, run) WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT ip_address, started_at, ended_at, attack_failures, user_id, user_failures,
       (SELECT min(s.timestamp) FROM logs s
        WHERE s.login_status = 'Success' AND s.ip_address = c.ip_address AND s.user_id = c.user_id
          AND s.timestamp BETWEEN c.first AND c.ended_at + INTERVAL 1 HOUR) AS entered_at
FROM cases c
