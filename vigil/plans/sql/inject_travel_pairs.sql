-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT *, CAST(NULL AS VARCHAR) AS injected_label FROM auth_logs
UNION ALL
SELECT -1, TIMESTAMP '2024-10-05 09:00:00', TIMESTAMP '2024-10-05 09:00:00', 'USR-00000051', '192.0.2.10',
       3.1390, 101.6869, 'Malaysia', 'Kuala Lumpur', 'scripted-client/1.0', 'Success', 'None'
UNION ALL
SELECT -2, TIMESTAMP '2024-10-05 09:10:00', TIMESTAMP '2024-10-05 09:10:00', 'USR-00000051', '192.0.2.20',
       52.3676, 4.9041, 'Netherlands', 'Amsterdam', 'scripted-client/1.0', 'Success', 'Impossible Travel'
