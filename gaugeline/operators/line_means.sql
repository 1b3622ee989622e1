SELECT substr(d, 1, 4) AS year, location,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM scanned_lines
WHERE d IS NOT NULL AND location IS NOT NULL
  AND min_temp IS NOT NULL AND max_temp IS NOT NULL AND rainfall IS NOT NULL
GROUP BY ALL
