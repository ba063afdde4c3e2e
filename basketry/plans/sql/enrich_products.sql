SELECT * FROM enriched_products
