-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH t AS (
    SELECT * FROM access_logs WHERE action IN ('Download', 'Export') AND employee_id IS NOT NULL
),
med AS (
    SELECT employee_id, count(*) AS transfers, quantile_cont(bytes_transferred::DOUBLE, 0.5) AS m
    FROM t GROUP BY employee_id
),
mad AS (
    SELECT t.employee_id, quantile_cont(abs(t.bytes_transferred - med.m), 0.5) AS d
    FROM t JOIN med USING (employee_id)
    GROUP BY t.employee_id
)
, e AS (
    SELECT a.access_id, a.timestamp, a.received_at, a.employee_id, a.system_accessed, a.action,
           a.bytes_transferred, r.name, r.department, r.role, r.shift_start_hour, r.shift_end_hour,
           r.risk_tier, CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
    FROM access_logs a
    LEFT JOIN hr_roster r ON a.employee_id = r.employee_id
)
SELECT e.access_id, e.timestamp, e.employee_id, e.department, e.action, e.bytes_transferred,
       (0.6745 * (e.bytes_transferred - med.m)) / (CASE WHEN mad.d IS NULL OR mad.d = 0 THEN 1e9 ELSE mad.d END)
         AS robust_z_score
FROM e
JOIN med ON e.employee_id = med.employee_id
LEFT JOIN mad ON e.employee_id = mad.employee_id
WHERE e.action IN ('Download', 'Export')
  AND e.bytes_transferred > 1e8
  AND (0.6745 * (e.bytes_transferred - med.m)) / (CASE WHEN mad.d IS NULL OR mad.d = 0 THEN 1e9 ELSE mad.d END) > 3.5
  AND NOT coalesce(e.bytes_transferred > 1e9
                   AND (e.hour_of_day < e.shift_start_hour OR e.hour_of_day >= e.shift_end_hour), false)
