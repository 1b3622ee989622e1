WITH used AS (
    SELECT * FROM daily_series WHERE is_temperature(max_temp)
), thresholds AS (
    SELECT location, list_sort(list(max_temp))[(9 * count(*) + 9) // 10] AS threshold FROM used GROUP BY location
)
SELECT location, min(day) AS first_day, max(day) AS last_day, count(*) AS days, threshold,
       max(max_temp) AS peak_temp
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY location ORDER BY day))::INT AS run
    FROM used JOIN thresholds USING (location) WHERE max_temp > threshold
)
GROUP BY location, run, threshold
HAVING count(*) >= 3
