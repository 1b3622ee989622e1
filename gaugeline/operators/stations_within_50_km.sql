SELECT a.location, b.location AS neighbour
FROM placed_stations AS a, placed_stations AS b
WHERE 2 * 6371 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
))) <= 50
