WITH timed AS (
    SELECT *, year(day)::INT AS year, utc_day(received_at) >= make_date(year(day) + 1, 2, 1) AS late,
           isfinite(min_temp) AND isfinite(max_temp) AND isfinite(rainfall) AS counts
    FROM dated_readings
), latest AS (
    SELECT * FROM (SELECT 'final' AS stage, * FROM timed UNION ALL SELECT 'published', * FROM timed WHERE NOT late)
    QUALIFY row_number() OVER (PARTITION BY stage, location, day ORDER BY received_at DESC, reading_id DESC) = 1
), means AS (
    SELECT stage, year, location, count(*) AS days,
           avg(min_temp) AS min_temp, avg(max_temp) AS max_temp, avg(rainfall) AS rainfall
    FROM latest WHERE counts GROUP BY ALL
)
SELECT year, location, coalesce(p.days, 0) AS published_days, coalesce(f.days, 0) AS final_days,
       p.min_temp AS published_min_temp, p.max_temp AS published_max_temp, p.rainfall AS published_rainfall,
       f.min_temp AS final_min_temp, f.max_temp AS final_max_temp, f.rainfall AS final_rainfall
FROM (SELECT DISTINCT year, location FROM timed WHERE late)
LEFT JOIN (SELECT * FROM means WHERE stage = 'published') AS p USING (year, location)
LEFT JOIN (SELECT * FROM means WHERE stage = 'final') AS f USING (year, location)
