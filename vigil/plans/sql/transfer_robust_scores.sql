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
SELECT t.access_id, t.employee_id, t.timestamp, t.action, t.bytes_transferred, med.m AS median_bytes,
       CASE WHEN mad.d IS NULL OR mad.d = 0 THEN 1e9 ELSE mad.d END AS mad_bytes,
       (0.6745 * (t.bytes_transferred - med.m)) / (CASE WHEN mad.d IS NULL OR mad.d = 0 THEN 1e9 ELSE mad.d END)
         AS robust_z_score
FROM t
LEFT JOIN med ON t.employee_id = med.employee_id
LEFT JOIN mad ON t.employee_id = mad.employee_id
