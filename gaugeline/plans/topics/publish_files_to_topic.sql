SELECT 0::BIGINT AS msg_partition, row_number() OVER (ORDER BY file_id, line_no) - 1 AS msg_offset,
       NULL::VARCHAR AS msg_key, line_text AS msg_value
FROM (SELECT * FROM weather_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))
