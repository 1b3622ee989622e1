SELECT DISTINCT put_id, row_key, qualifier, written_at, TRY(decode(cell_value)) AS as_text,
       (CASE WHEN octet_length(cell_value) = 8 THEN cell_value END)::BIT::DOUBLE AS as_number
FROM store_cells
WHERE cell_family = 'info' AND qualifier IN ('date', 'location', 'min_temp', 'max_temp', 'rainfall')
