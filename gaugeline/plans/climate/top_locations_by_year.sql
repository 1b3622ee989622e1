SELECT year, category,
       (row_number() OVER (PARTITION BY year, category ORDER BY direction * round(value, 6), location))::INT AS place,
       location, value
FROM (
    SELECT year, location, unnest(['warmest', 'coldest', 'wettest']) AS category,
           unnest([-1, 1, -1]) AS direction, unnest(means) AS value
    FROM (
        SELECT year(day)::INT AS year, location, [avg(max_temp), avg(min_temp), avg(rainfall)] AS means
        FROM plausible_days
        GROUP BY ALL
        HAVING count(*) >= 300
    )
)
QUALIFY place <= 10
