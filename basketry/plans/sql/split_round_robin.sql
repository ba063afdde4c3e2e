, numbered AS (
  SELECT CAST((row_number() OVER (ORDER BY order_id) - 1) % 4 + 1 AS INTEGER) AS batch_id FROM clean_orders
), ids AS (SELECT CAST(range + 1 AS INTEGER) AS batch_id FROM range(4))
SELECT ids.batch_id, count(n.batch_id) AS row_count
FROM ids LEFT JOIN numbered n ON ids.batch_id = n.batch_id GROUP BY ids.batch_id ORDER BY ids.batch_id
