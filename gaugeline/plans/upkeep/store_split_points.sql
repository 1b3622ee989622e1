WITH keys AS (
    SELECT DISTINCT d || '-' || location AS row_key FROM weather_readings
    WHERE row_key IS NOT NULL AND min_temp IS NOT NULL AND max_temp IS NOT NULL AND rainfall IS NOT NULL
), placed AS (
    SELECT row_key,
           (row_number() OVER (ORDER BY row_key) - 1) * least(16, count(*) OVER ()) // count(*) OVER () AS region
    FROM keys
)
SELECT region::INT AS region, if(region = 0, '', min(row_key)) AS start_key,
       lead(min(row_key)) OVER (ORDER BY region) AS end_key, count(*) AS row_keys
FROM placed
GROUP BY placed.region
