SELECT 'shop_orders' AS table_name, 'null_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL) AS failed_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM shop_orders GROUP BY order_id HAVING count(*) > 1)) AS failed_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'bad_slot' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE order_dow NOT BETWEEN 0 AND 6 OR order_hour_of_day NOT BETWEEN 0 AND 23) AS failed_rows
FROM shop_orders
UNION ALL
SELECT 'order_products_prior' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE (order_id, product_id) IN (SELECT (order_id, product_id) FROM order_products_prior GROUP BY order_id, product_id HAVING count(*) > 1)) AS failed_rows
FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'unknown_order' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS failed_rows
FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'unknown_product' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) AS failed_rows
FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'bad_flag' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE reordered NOT IN (0, 1)) AS failed_rows
FROM order_products_prior
UNION ALL
SELECT 'order_products_train' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE (order_id, product_id) IN (SELECT (order_id, product_id) FROM order_products_train GROUP BY order_id, product_id HAVING count(*) > 1)) AS failed_rows
FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'unknown_order' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS failed_rows
FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'unknown_product' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) AS failed_rows
FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'bad_flag' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE reordered NOT IN (0, 1)) AS failed_rows
FROM order_products_train
UNION ALL
SELECT 'products' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)) AS failed_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'unknown_aisle' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE aisle_id IS NULL OR aisle_id NOT IN (SELECT aisle_id FROM aisles)) AS failed_rows
FROM products
UNION ALL
SELECT 'products' AS table_name, 'unknown_department' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments)) AS failed_rows
FROM products
UNION ALL
SELECT 'aisles' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE aisle_id IN (SELECT aisle_id FROM aisles GROUP BY aisle_id HAVING count(*) > 1)) AS failed_rows
FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'repeated_key' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE department_id IN (SELECT department_id FROM departments GROUP BY department_id HAVING count(*) > 1)) AS failed_rows
FROM departments
