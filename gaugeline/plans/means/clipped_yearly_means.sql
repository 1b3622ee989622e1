WITH RECURSIVE clips AS (
    SELECT year(day)::INT AS year, location, metric, 0 AS step, list(value) AS remaining
    FROM (
        SELECT *, unnest(['min_temp', 'max_temp']) AS metric, unnest([min_temp, max_temp]) AS value
        FROM dated_readings
    )
    WHERE isfinite(value)
    GROUP BY ALL
    UNION ALL
    SELECT year, location, metric, step + 1, [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation + 1e-9]
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM clips)
    WHERE step < 5
)
SELECT year, location, metric, min(len(remaining)) AS kept, max(len(remaining)) - kept AS removed,
       (count(DISTINCT len(remaining)) - 1)::INT AS rounds, arg_max(list_avg(remaining), step) AS avg_value
FROM clips
GROUP BY year, location, metric
