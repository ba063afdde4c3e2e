, owned AS (
  SELECT DISTINCT user_id, product_id FROM fact_order_items
)
SELECT r.antecedent_product_id, r.consequent_product_id, a.product_name AS antecedent_product_name,
       b.product_name AS consequent_product_name, r.confidence, r.lift, count(*) AS buyers,
       count(*) FILTER (WHERE y.user_id IS NULL) AS audience
FROM association_rules r
JOIN owned x ON x.product_id = r.antecedent_product_id
LEFT JOIN owned y ON y.user_id = x.user_id AND y.product_id = r.consequent_product_id
LEFT JOIN dim_product a ON a.product_id = r.antecedent_product_id
LEFT JOIN dim_product b ON b.product_id = r.consequent_product_id
GROUP BY ALL
