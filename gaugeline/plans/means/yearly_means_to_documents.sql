SELECT * FROM line_means
