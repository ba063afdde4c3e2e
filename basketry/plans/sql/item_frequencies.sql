SELECT * FROM item_frequencies
