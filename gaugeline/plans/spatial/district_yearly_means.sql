SELECT year, coalesce(district, 'unknown') AS district, count(*) AS locations, sum(readings)::BIGINT AS readings,
       avg(avg_min_temp) AS avg_min_temp, avg(avg_max_temp) AS avg_max_temp, avg(avg_rainfall) AS avg_rainfall
FROM plausible_yearly_means LEFT JOIN stations USING (location)
GROUP BY ALL
