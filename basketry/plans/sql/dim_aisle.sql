SELECT * FROM dim_aisle
