-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH v AS (
    WITH e AS (
        SELECT a.access_id, a.timestamp, a.received_at, a.employee_id, a.system_accessed, a.action,
               a.bytes_transferred, r.name, r.department, r.role, r.shift_start_hour, r.shift_end_hour,
               r.risk_tier, CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
        FROM access_logs a
        LEFT JOIN hr_roster r ON a.employee_id = r.employee_id
    )
    SELECT access_id, timestamp, employee_id, department, system_accessed, action, bytes_transferred
    FROM e
    WHERE department IS NOT NULL AND system_accessed IS NOT NULL
      AND NOT EXISTS (
          SELECT 1 FROM system_entitlements g
          WHERE lower(trim(g.department)) = lower(trim(e.department))
            AND lower(trim(g.system_accessed)) = lower(trim(e.system_accessed)))
)
SELECT department, system_accessed, count(*) AS accesses,
       CAST(coalesce(sum(bytes_transferred), 0) AS BIGINT) AS bytes_total,
       count(DISTINCT employee_id) AS employees
FROM v
GROUP BY department, system_accessed
