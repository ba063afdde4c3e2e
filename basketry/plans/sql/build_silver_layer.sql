SELECT 'silver_orders' AS check_name, count(*) AS value FROM clean_orders
UNION ALL SELECT 'silver_order_items', count(*) FROM enriched_lines
UNION ALL SELECT 'silver_products_enriched', count(*) FROM enriched_products
UNION ALL SELECT 'silver_user_history', count(*) FROM user_history
UNION ALL SELECT 'silver_order_items_null_keys', count(*) FROM enriched_lines
  WHERE order_id IS NULL OR user_id IS NULL OR product_id IS NULL
