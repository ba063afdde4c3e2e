, days AS (
  SELECT o.order_id, CAST(min(t.placed_at) AS DATE) AS day
  FROM clean_orders o JOIN order_times t ON o.order_id = t.order_id WHERE t.placed_at IS NOT NULL GROUP BY o.order_id
),
habits AS (
  SELECT f.user_id, f.product_id, count(DISTINCT d.day) - 1 AS gaps, max(d.day) - min(d.day) AS span, max(d.day) AS last_day
  FROM fact_order_items f JOIN days d ON f.order_id = d.order_id GROUP BY f.user_id, f.product_id HAVING count(DISTINCT d.day) > 1
),
due AS (
  SELECT product_id, span + gaps * (last_day - (SELECT max(day) FROM days)) AS days_left, gaps FROM habits
)
SELECT d.product_id, any_value(p.product_name) AS product_name, count(*) AS due_users
FROM due d LEFT JOIN dim_product p ON p.product_id = d.product_id
WHERE days_left > 0 AND days_left <= 7 * gaps GROUP BY d.product_id
