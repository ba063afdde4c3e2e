SELECT * FROM pair_counts
