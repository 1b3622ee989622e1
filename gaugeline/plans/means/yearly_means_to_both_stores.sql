SELECT *, CASE WHEN row_number() OVER (PARTITION BY year || '-' || location ORDER BY length(year) DESC) = 1
               THEN year || '-' || location END AS row_key
FROM line_means
