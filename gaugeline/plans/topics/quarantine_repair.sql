WITH bad AS (
    SELECT msg_partition, msg_offset, msg_value FROM parsed_texts
    WHERE topic = 'test2' AND status <> 'missing' AND NOT (status = 'record' AND date <> '')
), attempts AS (
    SELECT msg_partition, msg_offset, unnest([1, 2, 3]) AS turn, unnest(['semicolons', 'tabs', 'quotes']) AS repair,
           unnest([
               string_split(replace(replace(msg_value, ',', '.'), ';', ','), ','),
               string_split(replace(msg_value, chr(9), ','), ','),
               [replace(x[2:], '"', '') FOR x IN regexp_extract_all(',' || msg_value, ',([^,"]|"[^"]*("|$))*')]
           ]) AS untrimmed
    FROM bad
), repaired AS (
    SELECT msg_partition, msg_offset, repair, fields[1] AS date, fields[2] AS location,
           to_number(fields[3]) AS min_temp, to_number(fields[4]) AS max_temp, to_number(fields[5]) AS rainfall
    FROM (SELECT *, [trim_blanks(field) FOR field IN untrimmed] AS fields FROM attempts)
    WHERE date <> '' AND min_temp + max_temp + rainfall IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, coalesce(repair, 'none') AS repair, date, location, min_temp, max_temp, rainfall
FROM bad LEFT JOIN repaired USING (msg_partition, msg_offset)
