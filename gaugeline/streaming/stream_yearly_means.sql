SELECT substr(date, 1, 4) AS year, location, count(*) AS records,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM feed_records
GROUP BY ALL
