-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH d AS (
    SELECT DISTINCT employee_id, lower(trim(department)) AS department FROM hr_roster WHERE department IS NOT NULL
),
w AS (
    SELECT employee_id, date_trunc('week', timestamp)::DATE AS week_start, count(*) AS transfers,
           sum(bytes_transferred)::BIGINT AS bytes_total
    FROM access_logs
    WHERE action IN ('Download', 'Export') AND timestamp IS NOT NULL AND bytes_transferred IS NOT NULL
    GROUP BY ALL
),
t AS (SELECT * FROM w JOIN d USING (employee_id)),
m AS (SELECT *, median(bytes_total) OVER (PARTITION BY week_start, department) AS peer_median FROM t),
s AS (
    SELECT *, median(abs(bytes_total - peer_median)) OVER (PARTITION BY week_start, department) AS d FROM m
),
z AS (
    SELECT *, 0.6745 * (bytes_total - peer_median) / CASE WHEN d = 0 THEN 1e9 ELSE d END AS score FROM s
)
SELECT week_start, department, employee_id, transfers, bytes_total, peer_median, score
FROM z
WHERE score > 3.5 AND bytes_total > 1e8
