SELECT year(day)::INT AS year, count(*) AS lines, count(min_temp + max_temp + rainfall) AS complete_lines,
       count(DISTINCT location) AS locations, min(day) AS first_day, max(day) AS last_day
FROM (SELECT *, real_day(d) AS day FROM scanned_lines)
WHERE day IS NOT NULL
GROUP BY ALL
