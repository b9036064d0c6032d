-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH target AS (
    SELECT min(employee_id) AS employee_id FROM hr_roster WHERE role = 'Hub Manager' HAVING min(employee_id) IS NOT NULL
)
SELECT *, CAST(NULL AS VARCHAR) AS injected_label FROM access_logs
UNION ALL
SELECT -(i + 1), TIMESTAMP '2024-01-15 02:00:00' + to_minutes(i * 3), TIMESTAMP '2024-01-15 02:00:00' + to_minutes(i * 3),
       t.employee_id, 'Customer_CRM', 'Export', 2500000000, 'Midnight Exfiltration'
FROM target t CROSS JOIN range(5) r(i)
