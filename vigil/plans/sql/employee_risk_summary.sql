-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH flags AS (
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
)
SELECT employee_id, count(*) AS accesses,
       count(*) FILTER (WHERE action IN ('Download', 'Export')) AS transfers,
       CAST(coalesce(sum(bytes_transferred) FILTER (WHERE action IN ('Download', 'Export')), 0) AS BIGINT)
         AS bytes_total,
       count(*) FILTER (WHERE flagged_threat = 'Midnight Exfiltration') AS midnight_exfiltration,
       count(*) FILTER (WHERE flagged_threat = 'Volume Anomaly (Slow Leak)') AS slow_leak,
       employee_id IN (SELECT employee_id FROM hr_roster WHERE employee_id IS NOT NULL) AS on_roster
FROM flags
WHERE employee_id IS NOT NULL
GROUP BY employee_id
