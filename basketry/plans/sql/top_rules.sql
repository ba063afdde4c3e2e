, ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent_product_id, consequent_product_id) AS INTEGER) AS rank
  FROM association_rules
)
SELECT r.rank, r.antecedent_product_id, r.consequent_product_id, a.product_name AS antecedent_product_name,
       b.product_name AS consequent_product_name, r.pair_order_count, r.support, r.confidence, r.lift
FROM ranked r
LEFT JOIN dim_product a ON r.antecedent_product_id = a.product_id
LEFT JOIN dim_product b ON r.consequent_product_id = b.product_id
WHERE r.rank <= 15 ORDER BY r.rank
