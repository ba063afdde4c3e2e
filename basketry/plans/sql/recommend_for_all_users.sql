, latest AS (
  SELECT user_id, order_id FROM (
    SELECT user_id, order_id, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC NULLS LAST, order_id DESC) AS rn
    FROM (SELECT DISTINCT user_id, order_id, order_number FROM fact_order_items) o
  ) t WHERE rn = 1
), seeds AS (
  SELECT DISTINCT f.user_id, f.product_id FROM fact_order_items f
  JOIN latest l ON f.user_id = l.user_id AND f.order_id = l.order_id
), matched AS (
  SELECT s.user_id, r.consequent_product_id AS recommended_product_id, max(r.confidence) AS best_confidence,
         max(r.lift) AS best_lift, count(*) AS matched_rule_count
  FROM seeds s JOIN association_rules r ON s.product_id = r.antecedent_product_id
  WHERE NOT EXISTS (SELECT 1 FROM seeds s2 WHERE s2.user_id = s.user_id AND s2.product_id = r.consequent_product_id)
  GROUP BY s.user_id, r.consequent_product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY matched_rule_count DESC, best_lift DESC, best_confidence DESC, recommended_product_id) AS INTEGER) AS rank
  FROM matched
)
SELECT r.user_id, r.rank, r.recommended_product_id, p.product_name, r.best_confidence, r.best_lift, r.matched_rule_count
FROM ranked r LEFT JOIN dim_product p ON r.recommended_product_id = p.product_id
WHERE r.rank <= 3
