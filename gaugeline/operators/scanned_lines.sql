SELECT file_id, line_no, nullif(fields[1], '\N') AS d, nullif(fields[2], '\N') AS location,
       numbers[1] AS min_temp, numbers[2] AS max_temp, numbers[3] AS rainfall
FROM (
    SELECT *, [to_number(cell) FOR cell IN [trim_blanks(field) FOR field IN fields[3:5]]] AS numbers
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM weather_lines)
)
