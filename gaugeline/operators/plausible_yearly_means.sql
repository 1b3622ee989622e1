SELECT year(day)::INT AS year, location, count(*) AS readings,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM dated_readings
WHERE is_temperature(min_temp) AND is_temperature(max_temp) AND is_rainfall(rainfall)
GROUP BY ALL
