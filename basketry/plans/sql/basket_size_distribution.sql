, banded AS (
  SELECT eval_set,
         CASE WHEN basket_size <= 1 THEN '1' WHEN basket_size <= 4 THEN '2-4'
              WHEN basket_size <= 9 THEN '5-9' WHEN basket_size <= 19 THEN '10-19' ELSE '20+' END AS size_band
  FROM fact_orders
), counted AS (
  SELECT eval_set, size_band, count(*) AS orders FROM banded GROUP BY eval_set, size_band
)
SELECT eval_set, size_band, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY eval_set) AS share_of_split
FROM counted
