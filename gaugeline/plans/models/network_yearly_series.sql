WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, year(day)::INT AS year, location, avg(max_temp) AS cell,
           0::DOUBLE AS level, 0::DOUBLE AS effect
    FROM daily_series
    WHERE is_temperature(max_temp)
    GROUP BY ALL
    HAVING count(*) >= 300
    UNION ALL
    SELECT sweep + 1, year, location, cell, new_level, avg(cell - new_level) OVER (PARTITION BY year)
    FROM (SELECT *, avg(cell - effect) OVER (PARTITION BY location) AS new_level FROM sweeps WHERE sweep < 20)
), levels AS (
    SELECT any_value(level) AS level FROM sweeps WHERE sweep = 20 GROUP BY location
)
SELECT year, count(*) AS locations, avg(cell) AS raw_mean,
       any_value(effect) + (SELECT avg(level) FROM levels) AS adjusted_mean
FROM sweeps
WHERE sweep = 20
GROUP BY year
