SELECT *, sum(readings) OVER (PARTITION BY year, metric ORDER BY bin)
          / sum(readings) OVER (PARTITION BY year, metric) AS cumulative_share
FROM (
    SELECT year(day)::INT AS year, metric, floor(value)::INT AS bin, count(DISTINCT reading_id) AS readings
    FROM (
        SELECT reading_id, real_day(d) AS day,
               unnest(['min_temp', 'max_temp']) AS metric, unnest([min_temp, max_temp]) AS value
        FROM weather_readings
    )
    WHERE day IS NOT NULL AND is_temperature(value)
    GROUP BY ALL
)
