SELECT year(day)::INT AS year, place AS location, count(*) AS days, days >= 300 AS full_year,
       count(repairs) AS repaired_days, count(*) FILTER (place <> spelling) AS respelled_days,
       avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
FROM (
    SELECT real_day(d) AS day, location AS spelling, coalesce(standard_location, location) AS place,
           min_temp, max_temp, rainfall, repairs
    FROM repaired_readings LEFT JOIN standard_spellings USING (location)
    WHERE day <= utc_day(received_at)
    QUALIFY row_number() OVER (PARTITION BY place, day ORDER BY received_at DESC, reading_id DESC) = 1
)
WHERE day IS NOT NULL AND place IS NOT NULL AND min_temp + max_temp + rainfall IS NOT NULL
GROUP BY 1, 2
