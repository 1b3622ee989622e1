SELECT topic, year(utc_day(msg_time))::INT AS year, count(*) AS lines, count(DISTINCT msg_value) AS distinct_lines,
       sum(strlen(msg_value))::BIGINT AS bytes
FROM weather_messages
WHERE NOT regexp_matches(msg_value, '[\r\n]')
GROUP BY ALL
