SELECT sha256(length(year) || ':' || year || ':' || location) AS doc_id, *
FROM (
    SELECT substr(d, 1, 4) AS year, location,
           avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall,
           if(min(utc_day(received_at)) < DATE '2024-01-01', 2, 1) AS revision
    FROM weather_readings
    WHERE d IS NOT NULL AND location IS NOT NULL AND min_temp + max_temp + rainfall IS NOT NULL
    GROUP BY ALL
)
