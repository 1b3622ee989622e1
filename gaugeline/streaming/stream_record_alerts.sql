WITH compared AS (
    SELECT * FROM (SELECT *, month(day) AS month FROM feed_records)
    JOIN (
        SELECT location, month(day) AS month, max(max_temp) FILTER (is_temperature(max_temp)) AS highest,
               min(min_temp) FILTER (is_temperature(min_temp)) AS lowest
        FROM dated_readings
        GROUP BY ALL
    ) USING (location, month)
)
SELECT msg_partition, msg_offset, 'high' AS kind, location, day, max_temp AS value, highest AS archive_value
FROM compared WHERE max_temp > highest AND NOT isnan(max_temp)
UNION ALL
SELECT msg_partition, msg_offset, 'low', location, day, min_temp, lowest FROM compared WHERE min_temp < lowest
