WITH RECURSIVE heavy AS (
    SELECT reading_id, location, day, rainfall FROM daily_series JOIN placed_stations USING (location)
    WHERE rainfall BETWEEN 10 AND 2000
), links AS (
    SELECT own.reading_id AS a, other.reading_id AS b
    FROM heavy AS own
    JOIN stations_within_50_km AS pairs USING (location)
    JOIN heavy AS other ON other.location = pairs.neighbour AND abs(other.day - own.day) <= 1
), reached(event_id, reading_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT event_id, b FROM reached JOIN links ON a = reading_id
)
SELECT event_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT location) AS locations,
       count(*) AS location_days, max(rainfall) AS peak_rainfall
FROM heavy JOIN (SELECT reading_id, min(event_id) AS event_id FROM reached GROUP BY ALL) USING (reading_id)
GROUP BY event_id
HAVING locations >= 3
