SELECT a.product_name AS seed_product_name, count(*) AS available_rule_count
FROM association_rules r LEFT JOIN dim_product a ON r.antecedent_product_id = a.product_id
GROUP BY a.product_name ORDER BY available_rule_count DESC, seed_product_name NULLS LAST LIMIT 50
