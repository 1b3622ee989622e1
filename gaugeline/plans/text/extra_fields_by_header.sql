WITH split AS (
    SELECT file_id, string_split(line_text, ',') AS fields,
           line_no = min(line_no) OVER (PARTITION BY file_id) AS is_first
    FROM weather_lines
), named AS (
    SELECT substr(body.fields[1], 1, 4) AS year, body.fields[2] AS location,
           unnest(header.fields[6:]) AS field_name,
           unnest([trim_blanks(field) FOR field IN body.fields[6:]]) AS cell
    FROM split AS body JOIN split AS header USING (file_id)
    WHERE header.is_first AND header.fields[1] = 'day' AND NOT body.is_first
)
SELECT year, location, field_name, count(*) AS value_count, avg(value) AS avg_value
FROM (SELECT *, to_number(cell) AS value FROM named)
WHERE field_name IS NOT NULL AND isfinite(value)
GROUP BY ALL
