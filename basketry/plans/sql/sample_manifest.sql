, o AS (
  SELECT * FROM shop_orders WHERE user_id IS NOT NULL AND ((user_id % 10) + 10) % 10 = 0
), l AS (
  SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)
)
SELECT CAST(10 AS INTEGER) AS sample_modulus, CAST(0 AS INTEGER) AS sample_remainder,
       (SELECT count(*) FROM o) AS sampled_orders, (SELECT count(DISTINCT order_id) FROM o) AS sampled_order_ids,
       (SELECT count(*) FROM l WHERE source_split = 'prior') AS sampled_prior_rows,
       (SELECT count(*) FROM l WHERE source_split = 'train') AS sampled_train_rows,
       ['products', 'aisles', 'departments'] AS lookup_files
