SELECT * EXCLUDE (fields, numbers), fields[1] AS date, real_day(fields[1]) AS day, fields[2] AS location,
       numbers[1] AS min_temp, numbers[2] AS max_temp, numbers[3] AS rainfall,
       CASE WHEN fields IS NULL THEN 'null_value'
            WHEN list_contains(fields[3:5], 'NA') THEN 'missing'
            WHEN len(fields) < 5 THEN 'short'
            WHEN list_count(numbers) < 3 THEN 'bad_number'
            ELSE 'record' END AS status
FROM (
    SELECT *, [to_number(field) FOR field IN fields[3:5]] AS numbers
    FROM (
        SELECT *, [trim_blanks(field) FOR field IN string_split(coalesce(line_text, msg_value), ',')] AS fields
        FROM (SELECT * FROM weather_lines UNION ALL BY NAME SELECT * FROM weather_messages)
    )
)
