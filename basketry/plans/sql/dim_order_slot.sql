SELECT * FROM dim_order_slot
