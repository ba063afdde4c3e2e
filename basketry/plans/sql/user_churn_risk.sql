, placed AS (
  SELECT order_id, min(placed_at) AS placed_at FROM order_times GROUP BY order_id
),
users AS (
  SELECT o.user_id, CAST(max(p.placed_at) AS DATE) AS last_order_date,
         avg(o.days_since_prior_order) AS typical_gap_days
  FROM clean_orders o LEFT JOIN placed p ON o.order_id = p.order_id
  GROUP BY o.user_id
),
away AS (
  SELECT user_id, last_order_date,
         CAST((SELECT max(last_order_date) FROM users) - last_order_date AS INTEGER) AS days_since_last_order,
         typical_gap_days
  FROM users
)
SELECT * FROM away WHERE days_since_last_order > typical_gap_days
