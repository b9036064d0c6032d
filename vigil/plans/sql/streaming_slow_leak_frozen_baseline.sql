-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH t AS (
    SELECT * FROM access_logs
    WHERE action IN ('Download', 'Export') AND employee_id IS NOT NULL
),
h AS (
    SELECT * FROM t WHERE bytes_transferred IS NOT NULL AND timestamp < TIMESTAMP '2024-07-01 00:00:00'
),
med AS (
    SELECT employee_id, quantile_cont(bytes_transferred::DOUBLE, 0.5) AS m FROM h GROUP BY employee_id
),
mad AS (
    SELECT h.employee_id, quantile_cont(abs(h.bytes_transferred - med.m), 0.5) AS d
    FROM h JOIN med USING (employee_id) GROUP BY h.employee_id
),
b AS (
    SELECT med.employee_id, med.m AS median_bytes, CASE WHEN mad.d = 0 THEN 1e9 ELSE mad.d END AS mad_bytes
    FROM med JOIN mad USING (employee_id)
)
SELECT t.access_id, t.employee_id, t.timestamp, t.bytes_transferred, b.median_bytes, b.mad_bytes,
       0.6745 * (t.bytes_transferred - b.median_bytes) / b.mad_bytes AS robust_z_score
FROM t JOIN b USING (employee_id)
WHERE t.timestamp >= TIMESTAMP '2024-07-01 00:00:00'
  AND t.bytes_transferred > 1e8
  AND 0.6745 * (t.bytes_transferred - b.median_bytes) / b.mad_bytes > 3.5
