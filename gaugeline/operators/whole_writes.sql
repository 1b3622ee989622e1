SELECT * FROM (
    SELECT row_key AS date,
           max(as_text) FILTER (qualifier = 'location') AS location,
           max(as_number) FILTER (qualifier = 'min_temp') AS min_temp,
           max(as_number) FILTER (qualifier = 'max_temp') AS max_temp,
           max(as_number) FILTER (qualifier = 'rainfall') AS rainfall,
           put_id
    FROM decoded_cells
    GROUP BY row_key, put_id
)
WHERE location IS NOT NULL AND min_temp + max_temp + rainfall IS NOT NULL
