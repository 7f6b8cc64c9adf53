SELECT * FROM token_counts WHERE occurrences > 500 ORDER BY 2 DESC, 1 LIMIT 50
