WITH nodes AS (
    SELECT north / 2 AS latitude, east / 2 AS longitude FROM range(-179, 180) AS n(north), range(-360, 360) AS e(east)
), distances AS (
    SELECT location, n.latitude, n.longitude, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(n.latitude - s.latitude) / 2) ** 2
               + cos(radians(n.latitude)) * cos(radians(s.latitude)) * sin(radians(n.longitude - s.longitude) / 2) ** 2
           ))) AS km, 1 / greatest(km, 1) ** 2 AS weight
    FROM placed_stations AS s JOIN nodes AS n ON n.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
)
SELECT year, latitude, longitude, count(*) AS locations,
       sum(weight * avg_min_temp) / sum(weight) AS avg_min_temp,
       sum(weight * avg_max_temp) / sum(weight) AS avg_max_temp,
       sum(weight * avg_rainfall) / sum(weight) AS avg_rainfall
FROM plausible_yearly_means JOIN distances USING (location)
WHERE km <= 75
GROUP BY ALL
