-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT 'hr_roster' AS source, employee_id AS key, count(*) AS records,
       count(DISTINCT (employee_id, name, department, role, shift_start_hour, shift_end_hour, risk_tier)) AS variants
FROM hr_roster WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_profiles', account_id, count(*),
       count(DISTINCT (account_id, city, acquisition_channel, onboarding_date))
FROM customer_profiles WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(*) > 1
