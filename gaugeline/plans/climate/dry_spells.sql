WITH spells AS (
    SELECT location, min(day) AS first_day, max(day) AS last_day, count(*) AS days
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY location ORDER BY day))::INT AS run
        FROM daily_series WHERE is_rainfall(rainfall) AND rainfall < 1
    )
    GROUP BY location, run
    HAVING count(*) >= 10
)
SELECT spells.*, coalesce(is_rainfall(rainfall) AND rainfall >= 1, false) AS ended_by_rain
FROM spells LEFT JOIN daily_series AS later ON later.location = spells.location AND later.day = last_day + 1
