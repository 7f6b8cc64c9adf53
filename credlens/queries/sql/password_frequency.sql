SELECT * FROM token_counts ORDER BY 2 DESC, 1
