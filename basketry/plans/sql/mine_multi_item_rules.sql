, pairs AS (
  SELECT antecedent_product_id AS a, consequent_product_id AS b, pair_order_count AS n
  FROM pair_counts WHERE antecedent_product_id < consequent_product_id
),
triples AS (
  SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, count(*) AS n
  FROM basket_items x
  JOIN basket_items y ON x.order_id = y.order_id AND x.product_id < y.product_id
  JOIN basket_items z ON x.order_id = z.order_id AND z.product_id NOT IN (x.product_id, y.product_id)
  GROUP BY ALL
)
SELECT t.a AS antecedent_product_id_1, t.b AS antecedent_product_id_2, t.c AS consequent_product_id,
       t.n AS itemset_order_count, p.n AS antecedent_order_count, f.item_order_count AS consequent_order_count,
       t.n / c.n AS support, t.n / p.n AS confidence, (t.n / p.n) / (f.item_order_count / c.n) AS lift
FROM triples t
JOIN pairs p ON t.a = p.a AND t.b = p.b
JOIN item_frequencies f ON t.c = f.product_id
CROSS JOIN basket_count c
WHERE t.n / c.n >= 0.005 AND t.n / p.n >= 0.2
