SELECT substr(d, 1, 4) AS year, location, count(*) AS lines,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall,
       max(year(utc_day(arrived_at)))::INT AS last_run
FROM scanned_lines JOIN input_files USING (file_id)
WHERE d IS NOT NULL AND location IS NOT NULL AND min_temp + max_temp + rainfall IS NOT NULL
GROUP BY ALL
