-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT a.*
FROM access_logs a
WHERE a.employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hr_roster r WHERE r.employee_id = a.employee_id)
