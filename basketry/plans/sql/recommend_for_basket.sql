, seed AS (
  SELECT antecedent_product_id AS product_id FROM association_rules
  GROUP BY antecedent_product_id
  ORDER BY count(*) DESC, antecedent_product_id LIMIT 2
), matched AS (
  SELECT r.consequent_product_id AS recommended_product_id, max(r.confidence) AS best_confidence,
         max(r.lift) AS best_lift, count(*) AS matched_rule_count
  FROM association_rules r
  WHERE r.antecedent_product_id IN (SELECT product_id FROM seed)
    AND r.consequent_product_id NOT IN (SELECT product_id FROM seed)
  GROUP BY r.consequent_product_id
)
SELECT CAST(row_number() OVER (ORDER BY matched_rule_count DESC, best_lift DESC, best_confidence DESC, recommended_product_id) AS INTEGER) AS rank,
       m.recommended_product_id, p.product_name, m.best_confidence, m.best_lift, m.matched_rule_count
FROM matched m LEFT JOIN dim_product p ON m.recommended_product_id = p.product_id
ORDER BY rank LIMIT 3
