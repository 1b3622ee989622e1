SELECT district, window_start, count(*) AS readings, avg(rainfall) AS avg_rainfall, max(rainfall) AS max_rainfall
FROM (
    SELECT DISTINCT reading_id, district, rainfall, unnest([day - back::INT FOR back IN range(28)]) AS window_start
    FROM dated_readings JOIN stations USING (location)
    WHERE district IS NOT NULL AND is_rainfall(rainfall)
)
WHERE isodow(window_start) = 1
GROUP BY ALL
