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
SELECT med.employee_id, med.transfers, med.m AS median_bytes, mad.d AS mad_bytes
FROM med LEFT JOIN mad ON med.employee_id = mad.employee_id
