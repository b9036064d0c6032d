-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', timestamp) AS DATE) AS month FROM ledger_entries
),
joined AS (
    SELECT account_id, min(onboarding_date) AS onboarding_date FROM customer_profiles GROUP BY account_id
),
s AS (
    SELECT month, month + INTERVAL 1 MONTH AS as_of, l.account_id, max(timestamp) AS latest,
           CAST(coalesce(sum(amount_myr), 0) AS DOUBLE) AS value
    FROM months JOIN ledger_entries l ON l.timestamp < month + INTERVAL 1 MONTH
    WHERE l.account_id IS NOT NULL GROUP BY ALL
),
a AS (
    SELECT s.*, floor(epoch_us(as_of) / 86400000000.0 - epoch_us(latest) / 86400000000.0) AS recency,
           date_diff('day', onboarding_date, CAST(as_of AS DATE)) AS age
    FROM s LEFT JOIN joined USING (account_id)
),
p AS (SELECT month, quantile_cont(value, 0.75) AS p75 FROM a GROUP BY month),
g AS (
    SELECT month, account_id, value,
           CASE WHEN recency > 90 THEN 'Churned'
                WHEN value > p75 AND recency > 30 AND recency <= 90 THEN 'At-Risk VIP'
                WHEN age < 60 AND recency <= 14 THEN 'New Active'
                WHEN value > p75 AND recency <= 14 THEN 'Champion'
                ELSE 'Standard' END AS segment
    FROM a JOIN p USING (month)
),
m AS (SELECT *, coalesce(lag(segment) OVER (PARTITION BY account_id ORDER BY month), 'First Seen') AS before FROM g)
SELECT month AS month_start, before AS from_segment, segment AS to_segment, count(*) AS accounts,
       CAST(sum(CAST(value AS DECIMAL(28, 2))) AS DOUBLE) AS value_total
FROM m GROUP BY ALL
