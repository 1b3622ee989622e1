SELECT d, location, row_number() OVER as_received AS version, reading_id, min_temp, max_temp, rainfall,
       received_at AS valid_from, lead(received_at) OVER as_received AS valid_to
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM weather_readings WHERE d IS NOT NULL AND location IS NOT NULL)
    QUALIFY [min_temp, max_temp, rainfall] IS DISTINCT FROM
        lag([min_temp, max_temp, rainfall]) OVER (PARTITION BY d, location ORDER BY received_at, reading_id)
)
WINDOW as_received AS (PARTITION BY d, location ORDER BY received_at, reading_id)
