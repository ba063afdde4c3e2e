SELECT order_hour_of_day, count(*) AS order_count, avg(CAST(basket_size AS DOUBLE)) AS avg_basket_size
FROM fact_orders GROUP BY order_hour_of_day ORDER BY order_hour_of_day NULLS LAST
