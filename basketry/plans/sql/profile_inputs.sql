SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) - count(user_id) AS null_count, count(DISTINCT user_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'eval_set' AS column_name, count(*) AS row_count, count(*) - count(eval_set) AS null_count, count(DISTINCT eval_set) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE eval_set IS NOT NULL GROUP BY eval_set)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, count(*) AS row_count, count(*) - count(order_number) AS null_count, count(DISTINCT order_number) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_dow' AS column_name, count(*) AS row_count, count(*) - count(order_dow) AS null_count, count(DISTINCT order_dow) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_dow IS NOT NULL GROUP BY order_dow)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_hour_of_day' AS column_name, count(*) AS row_count, count(*) - count(order_hour_of_day) AS null_count, count(DISTINCT order_hour_of_day) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE order_hour_of_day IS NOT NULL GROUP BY order_hour_of_day)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'days_since_prior_order' AS column_name, count(*) AS row_count, count(*) - count(days_since_prior_order) AS null_count, count(DISTINCT days_since_prior_order) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE days_since_prior_order IS NOT NULL GROUP BY days_since_prior_order)), 0) AS top_value_count FROM shop_orders
UNION ALL
SELECT 'order_products_prior' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_prior WHERE order_id IS NOT NULL GROUP BY order_id)), 0) AS top_value_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_prior WHERE product_id IS NOT NULL GROUP BY product_id)), 0) AS top_value_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS row_count, count(*) - count(add_to_cart_order) AS null_count, count(DISTINCT add_to_cart_order) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_prior WHERE add_to_cart_order IS NOT NULL GROUP BY add_to_cart_order)), 0) AS top_value_count FROM order_products_prior
UNION ALL
SELECT 'order_products_prior' AS table_name, 'reordered' AS column_name, count(*) AS row_count, count(*) - count(reordered) AS null_count, count(DISTINCT reordered) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_prior WHERE reordered IS NOT NULL GROUP BY reordered)), 0) AS top_value_count FROM order_products_prior
UNION ALL
SELECT 'order_products_train' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_train WHERE order_id IS NOT NULL GROUP BY order_id)), 0) AS top_value_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_train WHERE product_id IS NOT NULL GROUP BY product_id)), 0) AS top_value_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'add_to_cart_order' AS column_name, count(*) AS row_count, count(*) - count(add_to_cart_order) AS null_count, count(DISTINCT add_to_cart_order) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_train WHERE add_to_cart_order IS NOT NULL GROUP BY add_to_cart_order)), 0) AS top_value_count FROM order_products_train
UNION ALL
SELECT 'order_products_train' AS table_name, 'reordered' AS column_name, count(*) AS row_count, count(*) - count(reordered) AS null_count, count(DISTINCT reordered) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM order_products_train WHERE reordered IS NOT NULL GROUP BY reordered)), 0) AS top_value_count FROM order_products_train
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, count(DISTINCT product_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id)), 0) AS top_value_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) - count(product_name) AS null_count, count(DISTINCT product_name) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM products WHERE product_name IS NOT NULL GROUP BY product_name)), 0) AS top_value_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'aisle_id' AS column_name, count(*) AS row_count, count(*) - count(aisle_id) AS null_count, count(DISTINCT aisle_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM products WHERE aisle_id IS NOT NULL GROUP BY aisle_id)), 0) AS top_value_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) - count(department_id) AS null_count, count(DISTINCT department_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM products WHERE department_id IS NOT NULL GROUP BY department_id)), 0) AS top_value_count FROM products
UNION ALL
SELECT 'aisles' AS table_name, 'aisle_id' AS column_name, count(*) AS row_count, count(*) - count(aisle_id) AS null_count, count(DISTINCT aisle_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id)), 0) AS top_value_count FROM aisles
UNION ALL
SELECT 'aisles' AS table_name, 'aisle' AS column_name, count(*) AS row_count, count(*) - count(aisle) AS null_count, count(DISTINCT aisle) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM aisles WHERE aisle IS NOT NULL GROUP BY aisle)), 0) AS top_value_count FROM aisles
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) AS row_count, count(*) - count(department_id) AS null_count, count(DISTINCT department_id) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM departments WHERE department_id IS NOT NULL GROUP BY department_id)), 0) AS top_value_count FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department' AS column_name, count(*) AS row_count, count(*) - count(department) AS null_count, count(DISTINCT department) AS distinct_count,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM departments WHERE department IS NOT NULL GROUP BY department)), 0) AS top_value_count FROM departments
