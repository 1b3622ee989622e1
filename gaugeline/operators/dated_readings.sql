SELECT * FROM (SELECT *, real_day(d) AS day FROM weather_readings)
WHERE location IS NOT NULL AND day IS NOT NULL
