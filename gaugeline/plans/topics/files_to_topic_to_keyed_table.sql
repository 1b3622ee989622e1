SELECT date, location, min_temp, max_temp, rainfall, position AS msg_offset
FROM (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) - 1 AS position
    FROM (SELECT * FROM parsed_texts QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))
)
WHERE status = 'record' AND date <> ''
QUALIFY position = max(position) OVER (PARTITION BY date)
