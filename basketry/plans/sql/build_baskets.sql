SELECT * FROM baskets
