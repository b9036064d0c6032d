-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH m AS (
    SELECT DISTINCT account_id, timestamp FROM ledger_entries WHERE account_id IS NOT NULL AND timestamp IS NOT NULL
),
s AS (
    SELECT timestamp AS a, lead(timestamp) OVER (PARTITION BY account_id ORDER BY timestamp) AS b,
           (SELECT max(timestamp) + INTERVAL 1 DAY FROM ledger_entries) AS as_of
    FROM m
),
l AS (SELECT date_diff('microsecond', a, coalesce(b, as_of)) // 86400000000 AS days, b IS NOT NULL AS ended FROM s),
r AS (
    SELECT n AS silent_days,
           (SELECT count(*) FROM l WHERE days >= n) AS reached,
           (SELECT count(*) FROM l WHERE days = n AND ended) AS returned,
           (SELECT count(*) FROM l WHERE days = n AND NOT ended) AS still_open
    FROM range(1, (SELECT max(days) + 1 FROM l)) AS g(n)
)
SELECT *, 1 - product(1 - returned / reached) OVER (ORDER BY silent_days ROWS BETWEEN CURRENT ROW AND 89 FOLLOWING) AS return_chance
FROM r
