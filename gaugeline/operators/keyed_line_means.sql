SELECT year || '-' || location AS row_key, * FROM line_means
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY length(year) DESC) = 1
