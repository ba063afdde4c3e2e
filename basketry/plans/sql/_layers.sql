WITH
clean_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order
  FROM (
    SELECT order_id, user_id, trim(eval_set, ' ') AS eval_set, order_number, order_dow,
           order_hour_of_day, days_since_prior_order,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY user_id NULLS FIRST, trim(eval_set, ' ') NULLS FIRST,
                                       order_number NULLS FIRST, order_dow NULLS FIRST,
                                       order_hour_of_day NULLS FIRST,
                                       days_since_prior_order NULLS FIRST) AS rn
    FROM shop_orders
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL
  ) t
  WHERE rn = 1
),
enriched_products AS (
  SELECT product_id, product_name, aisle_id, department_id, aisle, department
  FROM (
    SELECT p.product_id, p.product_name, p.aisle_id, p.department_id, a.aisle, d.department,
           row_number() OVER (PARTITION BY p.product_id
                              ORDER BY p.product_name NULLS FIRST, p.aisle_id NULLS FIRST,
                                       p.department_id NULLS FIRST, a.aisle NULLS FIRST,
                                       d.department NULLS FIRST) AS rn
    FROM products p
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
    LEFT JOIN departments d ON p.department_id = d.department_id
  ) t
  WHERE rn = 1
),
order_lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 'prior' AS source_split
  FROM order_products_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 'train' AS source_split
  FROM order_products_train
),
enriched_lines AS (
  SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
         o.days_since_prior_order, l.product_id, p.product_name, p.aisle_id, p.aisle,
         p.department_id, p.department, l.add_to_cart_order,
         CAST(coalesce(l.reordered, 0) AS INTEGER) AS reordered, CAST(1 AS INTEGER) AS item_qty
  FROM order_lines l
  JOIN clean_orders o ON l.order_id = o.order_id
  LEFT JOIN enriched_products p ON l.product_id = p.product_id
  WHERE l.product_id IS NOT NULL
),
order_history AS (
  SELECT order_id, user_id, count(*) AS basket_size,
         avg(CAST(reordered AS DOUBLE)) AS reordered_item_rate,
         count(DISTINCT department_id) AS distinct_department_count
  FROM enriched_lines
  GROUP BY order_id, user_id
),
user_history AS (
  SELECT o.user_id, max(o.order_number) AS total_orders,
         avg(CAST(h.basket_size AS DOUBLE)) AS avg_basket_size,
         avg(o.days_since_prior_order) AS avg_days_since_prior_order,
         avg(h.reordered_item_rate) AS avg_reordered_item_rate,
         avg(CAST(h.distinct_department_count AS DOUBLE)) AS avg_distinct_department_count,
         avg(CAST(o.order_hour_of_day AS DOUBLE)) AS avg_order_hour_of_day,
         count(DISTINCT o.order_dow) AS active_days
  FROM clean_orders o
  LEFT JOIN order_history h ON o.order_id = h.order_id AND o.user_id = h.user_id
  GROUP BY o.user_id
),
dim_product AS (
  SELECT product_id, product_name, aisle_id, department_id FROM enriched_products
),
dim_aisle AS (
  SELECT aisle_id, min(aisle) AS aisle FROM enriched_products GROUP BY aisle_id
),
dim_department AS (
  SELECT department_id, min(department) AS department FROM enriched_products GROUP BY department_id
),
dim_order_slot AS (
  SELECT order_dow, order_hour_of_day,
         CASE WHEN order_hour_of_day < 6 THEN 'overnight'
              WHEN order_hour_of_day < 12 THEN 'morning'
              WHEN order_hour_of_day < 17 THEN 'afternoon'
              WHEN order_hour_of_day < 21 THEN 'evening'
              ELSE 'late_evening' END AS daypart
  FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM clean_orders) s
),
fact_order_items AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, product_id, aisle_id, department_id, add_to_cart_order,
         reordered, item_qty
  FROM enriched_lines
),
fact_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, count(*) AS basket_size,
         CAST(sum(reordered) AS BIGINT) AS reordered_item_count,
         count(DISTINCT department_id) AS distinct_department_count
  FROM fact_order_items
  GROUP BY order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
           days_since_prior_order
),
user_order_features AS (
  SELECT user_id, max(order_number) AS total_orders,
         avg(CAST(basket_size AS DOUBLE)) AS avg_basket_size,
         avg(days_since_prior_order) AS avg_days_since_prior_order,
         avg(CASE WHEN basket_size > 0
                  THEN CAST(reordered_item_count AS DOUBLE) / CAST(basket_size AS DOUBLE)
                  ELSE 0.0 END) AS avg_reordered_item_rate,
         avg(CAST(distinct_department_count AS DOUBLE)) AS avg_distinct_department_count,
         avg(CAST(order_hour_of_day AS DOUBLE)) AS avg_order_hour_of_day,
         count(DISTINCT order_dow) AS active_days
  FROM fact_orders
  GROUP BY user_id
),
user_feature_mart AS (
  SELECT coalesce(f.user_id, u.user_id) AS user_id,
         coalesce(f.total_orders, u.total_orders) AS total_orders,
         coalesce(f.avg_basket_size, u.avg_basket_size) AS avg_basket_size,
         coalesce(f.avg_days_since_prior_order, u.avg_days_since_prior_order) AS avg_days_since_prior_order,
         coalesce(f.avg_reordered_item_rate, u.avg_reordered_item_rate) AS avg_reordered_item_rate,
         coalesce(f.avg_distinct_department_count, u.avg_distinct_department_count) AS avg_distinct_department_count,
         coalesce(f.avg_order_hour_of_day, u.avg_order_hour_of_day) AS avg_order_hour_of_day,
         coalesce(f.active_days, u.active_days) AS active_days
  FROM user_order_features f
  FULL OUTER JOIN user_history u ON f.user_id = u.user_id
),
baskets AS (
  SELECT order_id, list_sort(list_distinct(list(product_id))) AS items,
         CAST(count(DISTINCT product_id) AS INTEGER) AS basket_size
  FROM fact_order_items
  WHERE product_id IS NOT NULL
  GROUP BY order_id
  HAVING count(DISTINCT product_id) >= 2
),
basket_items AS (
  SELECT DISTINCT order_id, product_id
  FROM fact_order_items
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM baskets)
),
item_frequencies AS (
  SELECT product_id, count(*) AS item_order_count FROM basket_items GROUP BY product_id
),
pair_counts AS (
  SELECT a.product_id AS antecedent_product_id, b.product_id AS consequent_product_id,
         count(*) AS pair_order_count
  FROM basket_items a
  JOIN basket_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
),
basket_count AS (
  SELECT CAST(count(*) AS DOUBLE) AS n FROM baskets
),
association_rules AS (
  SELECT [p.antecedent_product_id] AS antecedent, [p.consequent_product_id] AS consequent,
         p.antecedent_product_id, p.consequent_product_id, p.pair_order_count,
         fa.item_order_count AS antecedent_order_count,
         fb.item_order_count AS consequent_order_count,
         p.pair_order_count / n.n AS support,
         p.pair_order_count / CAST(fa.item_order_count AS DOUBLE) AS confidence,
         (p.pair_order_count / CAST(fa.item_order_count AS DOUBLE))
           / (fb.item_order_count / n.n) AS lift,
         CAST(1 AS INTEGER) AS antecedent_size, CAST(1 AS INTEGER) AS consequent_size
  FROM pair_counts p
  JOIN item_frequencies fa ON p.antecedent_product_id = fa.product_id
  JOIN item_frequencies fb ON p.consequent_product_id = fb.product_id
  CROSS JOIN basket_count n
  WHERE p.pair_order_count / n.n >= 0.005
    AND p.pair_order_count / CAST(fa.item_order_count AS DOUBLE) >= 0.2
    AND p.pair_order_count >= 1
),
demand_cube AS (
  SELECT department_id, order_dow,
         CAST(GROUPING(department_id, order_dow) AS INTEGER) AS grouping_level,
         CAST(sum(item_qty) AS BIGINT) AS total_items,
         count(DISTINCT order_id) AS distinct_orders
  FROM fact_order_items
  GROUP BY CUBE (department_id, order_dow)
),
slot_rollup AS (
  SELECT order_dow, order_hour_of_day,
         CAST(GROUPING(order_dow, order_hour_of_day) AS INTEGER) AS grouping_level,
         count(*) AS order_count, avg(CAST(basket_size AS DOUBLE)) AS avg_basket_size
  FROM fact_orders
  GROUP BY ROLLUP (order_dow, order_hour_of_day)
),
daypart_department_baskets AS (
  SELECT s.daypart, i.department_id, count(DISTINCT i.order_id) AS orders_seen,
         avg(CAST(o.basket_size AS DOUBLE)) AS avg_basket_size
  FROM fact_order_items i
  JOIN fact_orders o ON i.order_id = o.order_id
  JOIN dim_order_slot s ON i.order_dow = s.order_dow AND i.order_hour_of_day = s.order_hour_of_day
  GROUP BY s.daypart, i.department_id
),
validate_cube AS (
  SELECT coalesce(c.department_id, m.department_id) AS department_id,
         coalesce(c.order_dow, m.order_dow) AS order_dow,
         c.total_items, c.distinct_orders, m.manual_total_items,
         coalesce(c.total_items = m.manual_total_items, false) AS matches
  FROM (SELECT * FROM demand_cube WHERE grouping_level = 0) c
  FULL OUTER JOIN (
    SELECT department_id, order_dow, CAST(sum(item_qty) AS BIGINT) AS manual_total_items
    FROM fact_order_items GROUP BY department_id, order_dow
  ) m ON c.department_id IS NOT DISTINCT FROM m.department_id
     AND c.order_dow IS NOT DISTINCT FROM m.order_dow
)
