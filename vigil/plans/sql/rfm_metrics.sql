-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH d AS (SELECT max(timestamp) + INTERVAL 1 DAY AS as_of FROM ledger_entries)
SELECT account_id,
       CAST(floor(date_diff('microsecond', max(timestamp), any_value(d.as_of)) / 86400000000.0) AS BIGINT)
         AS recency_days,
       count(transaction_id) AS frequency_count,
       CAST(coalesce(sum(amount_myr), 0) AS DOUBLE) AS lifetime_value_myr
FROM ledger_entries CROSS JOIN d
WHERE account_id IS NOT NULL
GROUP BY account_id
