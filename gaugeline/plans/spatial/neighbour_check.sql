WITH changes AS (
    SELECT today.location, today.day, today.max_temp - earlier.max_temp AS change
    FROM daily_series AS today
    JOIN daily_series AS earlier ON earlier.location = today.location AND earlier.day = today.day - 1
    WHERE is_temperature(today.max_temp) AND is_temperature(earlier.max_temp)
), pairs AS (
    SELECT * FROM stations_within_50_km WHERE location <> neighbour
)
SELECT own.location, own.day, own.change, count(*) AS neighbours,
       list_sort(list(other.change))[(count(*) + 1) // 2] AS neighbour_change
FROM changes AS own
JOIN pairs USING (location)
JOIN changes AS other ON other.location = pairs.neighbour AND other.day = own.day
GROUP BY own.location, own.day, own.change
HAVING neighbours >= 2 AND abs(own.change - neighbour_change) > 6.05
