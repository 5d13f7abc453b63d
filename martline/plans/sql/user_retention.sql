-- Users of each registration month with a session in each later month.
WITH users AS (
  SELECT _id.oid AS user_id, date_trunc('month', timezone('UTC', registration_date)) AS cohort
  FROM shop_users WHERE registration_date IS NOT NULL
), sessions AS (
  SELECT user_id.oid AS user_id, date_trunc('month', timezone('UTC', start_time)) AS m FROM user_sessions
), numbered AS (
  SELECT user_id, cohort, unnest(generate_series(cohort, (SELECT max(m) FROM sessions), INTERVAL 1 MONTH)) AS m FROM users
)
SELECT strftime(n.cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', n.cohort, n.m) AS INTEGER) AS month_number,
       count(DISTINCT n.user_id) AS cohort_size, count(DISTINCT s.user_id) AS active_users,
       count(DISTINCT s.user_id) / count(DISTINCT n.user_id) AS retention
FROM numbered n LEFT JOIN sessions s ON s.user_id = n.user_id AND s.m = n.m
GROUP BY n.cohort, n.m
