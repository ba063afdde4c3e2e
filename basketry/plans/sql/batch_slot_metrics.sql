SELECT order_dow, order_hour_of_day, count(*) AS batch_order_count,
       avg(CAST(basket_size AS DOUBLE)) AS batch_avg_basket_size,
       CAST(sum(reordered_item_count) AS BIGINT) AS batch_reordered_items
FROM order_feed GROUP BY order_dow, order_hour_of_day
