SELECT *, avg(avg_temp) OVER all_years AS normal_temp, avg(avg_rainfall) OVER all_years AS normal_rainfall,
       count(*) OVER all_years AS years, avg_temp - normal_temp AS temp_anomaly
FROM (
    SELECT location, year(day)::INT AS year, month(day)::INT AS month, count(*) AS days,
           avg((min_temp + max_temp) / 2) AS avg_temp, avg(rainfall) AS avg_rainfall
    FROM plausible_days
    GROUP BY ALL
    HAVING count(*) >= 20
)
WINDOW all_years AS (PARTITION BY location, month)
