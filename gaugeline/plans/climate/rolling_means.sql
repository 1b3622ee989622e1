SELECT location, day, count(*) OVER recent AS days, avg(min_temp) OVER recent AS avg_min_temp,
       avg(max_temp) OVER recent AS avg_max_temp, avg(rainfall) OVER recent AS avg_rainfall
FROM plausible_days
WINDOW recent AS (PARTITION BY location ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)
