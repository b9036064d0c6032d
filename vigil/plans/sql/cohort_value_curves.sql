-- DuckDB statement over views named after the tables; the tests compare the query with it.
WITH a AS (
    SELECT account_id, CAST(date_trunc('month', min(onboarding_date)) AS DATE) AS cohort_month,
           min(acquisition_channel) AS acquisition_channel
    FROM customer_profiles GROUP BY account_id HAVING min(onboarding_date) IS NOT NULL
),
sizes AS (SELECT cohort_month, acquisition_channel, count(*) AS accounts FROM a GROUP BY ALL),
v AS (
    SELECT cohort_month, acquisition_channel, CAST(date_trunc('month', timestamp) AS DATE) AS activity_month,
           count(DISTINCT account_id) AS active_accounts, coalesce(sum(amount_myr), 0) AS value_month
    FROM ledger_entries JOIN a USING (account_id) GROUP BY ALL
)
SELECT v.cohort_month, v.acquisition_channel, activity_month, accounts, active_accounts,
       active_accounts / accounts AS retention, CAST(value_month AS DOUBLE) AS value_month,
       CAST(sum(value_month) OVER (PARTITION BY v.cohort_month, v.acquisition_channel ORDER BY activity_month) AS DOUBLE) AS value_to_date
FROM v JOIN sizes s ON v.cohort_month = s.cohort_month AND v.acquisition_channel IS NOT DISTINCT FROM s.acquisition_channel
