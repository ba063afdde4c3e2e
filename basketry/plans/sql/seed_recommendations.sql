, named AS (
  SELECT r.*, a.product_name AS seed_product_name, b.product_name AS recommended_product_name
  FROM association_rules r
  LEFT JOIN dim_product a ON r.antecedent_product_id = a.product_id
  LEFT JOIN dim_product b ON r.consequent_product_id = b.product_id
), seed AS (
  SELECT seed_product_name FROM named GROUP BY seed_product_name
  ORDER BY count(*) DESC, seed_product_name NULLS LAST LIMIT 1
), ranked AS (
  SELECT n.*, CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent_product_id, consequent_product_id) AS INTEGER) AS rank
  FROM named n WHERE n.seed_product_name = (SELECT seed_product_name FROM seed)
)
SELECT rank, seed_product_name, recommended_product_name, consequent_product_id, pair_order_count, support, confidence, lift
FROM ranked WHERE rank <= 10 ORDER BY rank
