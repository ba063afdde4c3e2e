SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedent_product_id, consequent_product_id) AS INTEGER) AS rank,
       antecedent_product_id, consequent_product_id, pair_order_count, support, confidence, lift
FROM association_rules
ORDER BY lift DESC, confidence DESC, antecedent_product_id, consequent_product_id
LIMIT 10
