SELECT * FROM passwords WHERE length(password) > 0
