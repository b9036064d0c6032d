-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH s AS (
    WITH d AS (
        SELECT max(timestamp) + INTERVAL 1 DAY AS as_of FROM ledger_entries
    ),
    m AS (
        SELECT account_id, max(timestamp) AS last_ts, count(transaction_id) AS frequency_count,
               coalesce(sum(amount_myr), 0) AS v
        FROM ledger_entries
        WHERE account_id IS NOT NULL
        GROUP BY account_id
    ),
    e AS (
        SELECT m.account_id,
               CAST(floor(date_diff('microsecond', m.last_ts, d.as_of) / 86400000000.0) AS BIGINT) AS recency_days,
               m.frequency_count,
               CAST(m.v AS DOUBLE) AS lifetime_value_myr,
               p.city, p.acquisition_channel, p.onboarding_date,
               CAST(floor(date_diff('microsecond', CAST(p.onboarding_date AS TIMESTAMP), d.as_of) / 86400000000.0)
                    AS BIGINT) AS account_age_days,
               CASE WHEN m.frequency_count > 0 THEN CAST(m.v AS DOUBLE) / m.frequency_count END
                 AS avg_transaction_value
        FROM m CROSS JOIN d
        LEFT JOIN customer_profiles p ON m.account_id = p.account_id
    ),
    q AS (
        SELECT quantile_cont(lifetime_value_myr, 0.75) AS p75 FROM e
    )
    SELECT e.*,
           CASE
             WHEN recency_days > 90 THEN 'Churned'
             WHEN lifetime_value_myr > p75 AND recency_days > 30 AND recency_days <= 90 THEN 'At-Risk VIP'
             WHEN account_age_days < 60 AND recency_days <= 14 THEN 'New Active'
             WHEN lifetime_value_myr > p75 AND recency_days <= 14 THEN 'Champion'
             ELSE 'Standard'
           END AS customer_segment
    FROM e CROSS JOIN q
)
SELECT account_id, recency_days, frequency_count, lifetime_value_myr, city, acquisition_channel,
       onboarding_date, account_age_days, avg_transaction_value
FROM s
