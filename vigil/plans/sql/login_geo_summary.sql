-- DuckDB statement over views named after the tables; the tests compare the query with it.
SELECT country, city, count(*) AS attempts,
       count(*) FILTER (WHERE login_status = 'Failed') AS failures,
       count(DISTINCT user_id) AS users, count(DISTINCT ip_address) AS addresses
FROM auth_logs
GROUP BY country, city
