WITH spans AS (
    SELECT location, metric, day, value, lead(value) OVER series AS next_value,
           (lead(day) OVER series - day - 1)::INT AS gap_days
    FROM (
        SELECT *, unnest(['min_temp', 'max_temp']) AS metric, unnest([min_temp, max_temp]) AS value
        FROM daily_series
    )
    WHERE is_temperature(value)
    WINDOW series AS (PARTITION BY location, metric ORDER BY day)
)
SELECT location, metric, day + step::INT AS day,
       (value * (gap_days + 1 - step) + next_value * step) / (gap_days + 1) AS value, gap_days
FROM (SELECT *, unnest(generate_series(1, gap_days)) AS step FROM spans WHERE gap_days <= 7)
