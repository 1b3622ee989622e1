SELECT location, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS deliveries
FROM (
    SELECT *, count(*) FILTER (silence > 48 * 3600e6) OVER (PARTITION BY location ORDER BY received_at) AS breaks
    FROM (
        SELECT location, received_at,
               epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY location ORDER BY received_at)
                   AS silence
        FROM weather_readings
        WHERE location IS NOT NULL
    )
)
GROUP BY location, breaks
