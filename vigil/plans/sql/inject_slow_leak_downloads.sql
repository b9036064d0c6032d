-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH target AS (
    SELECT min(employee_id) AS employee_id FROM hr_roster WHERE role = 'Financial Analyst'
    HAVING min(employee_id) IS NOT NULL
)
SELECT *, CAST(NULL AS VARCHAR) AS injected_label FROM access_logs
UNION ALL
SELECT -(1000 + i + 1), TIMESTAMP '2024-06-29 10:00:00' + to_hours(i * 2), TIMESTAMP '2024-06-29 10:00:00' + to_hours(i * 2),
       t.employee_id, 'Financial_Ledger', 'Download', 850000000, 'Volume Anomaly (Slow Leak)'
FROM target t CROSS JOIN range(20) r(i)
