SELECT * FROM token_counts WHERE occurrences > 500
