SELECT year(day)::INT AS year, location, count(*) AS days, count(topic) AS days_from_topic,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM (
    SELECT * FROM parsed_texts
    WHERE (topic IS NULL OR topic = 'test2') AND status = 'record' AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, location
        ORDER BY msg_offset DESC NULLS LAST, msg_partition DESC, file_id DESC, line_no DESC
    ) = 1
)
GROUP BY ALL
