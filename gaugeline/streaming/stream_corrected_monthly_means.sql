SELECT location, date_trunc('month', day)::DATE AS month, count(*) AS days,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM daily_series
WHERE isfinite(min_temp) AND isfinite(max_temp) AND isfinite(rainfall)
GROUP BY ALL
