SELECT user_id, avg(CAST(basket_size AS DOUBLE)) AS avg_basket_size FROM fact_orders GROUP BY user_id
