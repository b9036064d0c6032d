-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT a.access_id, a.timestamp, a.employee_id, a.system_accessed, a.action, a.bytes_transferred,
       r.department, r.shift_start_hour, r.shift_end_hour, CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
FROM access_logs a
JOIN hr_roster r ON a.employee_id = r.employee_id
WHERE a.action IN ('Download', 'Export') AND a.bytes_transferred > 1e9
  AND (hour(a.timestamp) < r.shift_start_hour OR hour(a.timestamp) >= r.shift_end_hour)
