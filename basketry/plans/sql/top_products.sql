, per_name AS (
  SELECT p.product_name, count(*) AS items_seen, count(DISTINCT f.order_id) AS distinct_orders
  FROM fact_order_items f LEFT JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_name
)
SELECT CAST(row_number() OVER (ORDER BY items_seen DESC, distinct_orders DESC, product_name NULLS LAST) AS INTEGER) AS rank,
       product_name, items_seen, distinct_orders
FROM per_name ORDER BY rank LIMIT 15
