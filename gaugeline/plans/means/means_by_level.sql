SELECT period, location, count(*) AS readings,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM (SELECT *, unnest([d[:7], d[:4], 'all']) AS period FROM dated_readings)
WHERE isfinite(min_temp) AND isfinite(max_temp) AND isfinite(rainfall)
GROUP BY GROUPING SETS ((period, location), (period))
