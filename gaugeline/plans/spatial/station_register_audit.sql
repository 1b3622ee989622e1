WITH reported AS (
    SELECT location, count(*) AS readings, max(received_at) AS last_received_at
    FROM weather_readings
    WHERE location IS NOT NULL
    GROUP BY location
), problems AS (
    SELECT location, 'unlisted' AS problem FROM reported ANTI JOIN stations USING (location)
    UNION ALL
    SELECT location, 'silent' FROM stations ANTI JOIN reported USING (location)
    UNION ALL
    SELECT location, 'no_position' FROM stations ANTI JOIN placed_stations USING (location)
    UNION ALL
    SELECT location, 'no_district' FROM stations WHERE district IS NULL
    UNION ALL
    SELECT location, 'shared_position' FROM placed_stations QUALIFY count(*) OVER (PARTITION BY latitude, longitude) > 1
)
SELECT location, problem, coalesce(readings, 0) AS readings, last_received_at
FROM problems LEFT JOIN reported USING (location)
