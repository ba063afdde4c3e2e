, head AS (
  SELECT * FROM fact_orders ORDER BY order_id LIMIT 4000
)
SELECT *, CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS row_num,
       CAST((row_number() OVER (ORDER BY order_id) - 1) % 4 + 1 AS INTEGER) AS batch_id
FROM head
