WITH gaps AS (
    SELECT location, lag(day) OVER (PARTITION BY location ORDER BY day) + 1 AS first_day, day - 1 AS last_day
    FROM (SELECT DISTINCT location, day FROM dated_readings WHERE min_temp + max_temp + rainfall IS NOT NULL)
    QUALIFY first_day <= last_day
)
SELECT gaps.*, last_day - first_day + 1 AS days, count(DISTINCT day) AS incomplete_days
FROM gaps LEFT JOIN dated_readings AS r ON r.location = gaps.location AND day BETWEEN first_day AND last_day
GROUP BY ALL
