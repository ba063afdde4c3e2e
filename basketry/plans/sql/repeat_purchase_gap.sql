, buys AS (
  SELECT DISTINCT user_id, product_id, order_id, order_number
  FROM fact_order_items WHERE order_number IS NOT NULL
), gaps AS (
  SELECT product_id,
         order_number - lag(order_number) OVER (PARTITION BY user_id, product_id
                                                ORDER BY order_number, order_id) AS gap
  FROM buys
)
SELECT product_id, count(*) AS repeat_purchases, avg(CAST(gap AS DOUBLE)) AS mean_gap,
       CAST(quantile_disc(gap, 0.5) AS INTEGER) AS median_gap,
       CAST(min(gap) AS INTEGER) AS min_gap, CAST(max(gap) AS INTEGER) AS max_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id
