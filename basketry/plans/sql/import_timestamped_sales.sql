, timed AS (
  SELECT o.order_id, o.user_id, min(t.placed_at) AS placed_at
  FROM clean_orders o JOIN order_times t ON o.order_id = t.order_id
  WHERE t.placed_at IS NOT NULL
  GROUP BY o.order_id, o.user_id
),
numbered AS (
  SELECT order_id, user_id, placed_at,
         CAST(row_number() OVER w AS INTEGER) AS order_number,
         CAST(least(30, CAST(placed_at AS DATE) - lag(CAST(placed_at AS DATE)) OVER w) AS DOUBLE) AS gap,
         lag(order_id) OVER w AS previous
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY placed_at, order_id)
),
bought AS (
  SELECT n.order_id, n.user_id, n.order_number, l.product_id,
         min(n.order_number) OVER (PARTITION BY n.user_id, l.product_id) AS first_number
  FROM order_lines l JOIN numbered n ON l.order_id = n.order_id
),
sizes AS (
  SELECT order_id, count(*) AS basket_size, count(*) FILTER (first_number < order_number) AS reordered
  FROM bought GROUP BY order_id
)
SELECT n.order_id, n.user_id, n.order_number, CAST(dayofweek(n.placed_at) AS INTEGER) AS order_dow,
       CAST(hour(n.placed_at) AS INTEGER) AS order_hour_of_day,
       CASE WHEN n.previous IS NOT NULL THEN n.gap END AS days_since_prior_order,
       coalesce(s.basket_size, 0) AS basket_size, coalesce(s.reordered, 0) AS reordered_item_count
FROM numbered n LEFT JOIN sizes s ON n.order_id = s.order_id
