, sent AS (
  SELECT order_id, min(received_at) AS first_received_at, max(basket_size) AS expected_items FROM order_feed GROUP BY order_id
),
arrived AS (
  SELECT s.order_id, count(DISTINCT (l.line_number, l.product_id)) AS received_items
  FROM sent s JOIN order_feed_lines l ON l.order_id = s.order_id
    AND l.received_at BETWEEN s.first_received_at AND s.first_received_at + INTERVAL 1 HOUR
  GROUP BY s.order_id
)
SELECT s.order_id, s.first_received_at, s.expected_items, coalesce(a.received_items, 0) AS received_items,
       coalesce(a.received_items, 0) >= s.expected_items AS is_complete
FROM sent s LEFT JOIN arrived a ON a.order_id = s.order_id
