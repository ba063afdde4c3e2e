SELECT 'fact_order_items' AS check_name, count(*) AS value FROM fact_order_items
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items_null_keys', count(*) FROM fact_order_items
  WHERE order_id IS NULL OR user_id IS NULL OR product_id IS NULL OR department_id IS NULL
UNION ALL SELECT 'fact_order_items_bad_reordered', count(*) FROM fact_order_items
  WHERE reordered IS NULL OR reordered NOT IN (0, 1)
