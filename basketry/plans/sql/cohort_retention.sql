, placed AS (
  SELECT o.user_id, date_trunc('month', min(t.placed_at)) AS month
  FROM clean_orders o JOIN order_times t ON o.order_id = t.order_id
  WHERE t.placed_at IS NOT NULL
  GROUP BY o.order_id, o.user_id
),
cohorts AS (
  SELECT user_id, min(month) AS cohort FROM placed GROUP BY user_id
),
sizes AS (
  SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort
),
active AS (
  SELECT c.cohort, date_diff('month', c.cohort, p.month) AS months_since, count(DISTINCT p.user_id) AS active_users
  FROM placed p JOIN cohorts c ON p.user_id = c.user_id
  GROUP BY ALL
)
SELECT CAST(a.cohort AS DATE) AS cohort_month, CAST(a.months_since AS INTEGER) AS months_since,
       s.cohort_users, a.active_users, a.active_users / s.cohort_users AS retention
FROM active a JOIN sizes s ON a.cohort = s.cohort
