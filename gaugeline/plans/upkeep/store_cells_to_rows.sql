SELECT row_key,
       max(as_text) FILTER (newest AND qualifier = 'date') AS date,
       max(as_text) FILTER (newest AND qualifier = 'location') AS location,
       max(as_number) FILTER (newest AND qualifier = 'min_temp') AS min_temp,
       max(as_number) FILTER (newest AND qualifier = 'max_temp') AS max_temp,
       max(as_number) FILTER (newest AND qualifier = 'rainfall') AS rainfall,
       count(DISTINCT put_id) AS puts
FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC, put_id DESC) = 1 AS newest
    FROM decoded_cells
)
GROUP BY row_key
