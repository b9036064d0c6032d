-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT role, min(employee_id) AS employee_id, count(DISTINCT employee_id) AS holders
FROM hr_roster
WHERE role IS NOT NULL
GROUP BY role
