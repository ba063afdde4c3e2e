, ids AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE user_id IS NOT NULL AND ((user_id % 10) + 10) % 10 = 0 AND order_id IS NOT NULL
)
SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM ids)
