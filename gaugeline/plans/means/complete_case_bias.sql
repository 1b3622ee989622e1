SELECT substr(d, 1, 4) AS year, location, metric, count(*) AS readings, count(value) AS present,
       count(*) FILTER (whole) AS complete, avg(value) AS avg_present, avg(value) FILTER (whole) AS avg_complete
FROM (
    SELECT d, location, min_temp + max_temp + rainfall IS NOT NULL AS whole,
           unnest(['min_temp', 'max_temp', 'rainfall']) AS metric, unnest([min_temp, max_temp, rainfall]) AS value
    FROM weather_readings
    WHERE d IS NOT NULL AND location IS NOT NULL
)
GROUP BY ALL
