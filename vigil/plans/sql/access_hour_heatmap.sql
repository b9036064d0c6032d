-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH e AS (
    SELECT a.access_id, a.timestamp, a.received_at, a.employee_id, a.system_accessed, a.action,
           a.bytes_transferred, r.name, r.department, r.role, r.shift_start_hour, r.shift_end_hour,
           r.risk_tier, CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
    FROM access_logs a
    LEFT JOIN hr_roster r ON a.employee_id = r.employee_id
)
SELECT department, hour_of_day, action, count(*) AS accesses,
       CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS bytes_total
FROM e
GROUP BY department, hour_of_day, action
