WITH latest AS (
    SELECT d, location, utc_day(received_at) >= DATE '2024-01-01' AS in_batch, reading_id,
           [min_temp, max_temp, rainfall] AS metrics
    FROM weather_readings
    WHERE d IS NOT NULL AND location IS NOT NULL AND min_temp + max_temp + rainfall IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d, location, in_batch ORDER BY received_at DESC, reading_id DESC) = 1
)
SELECT d, location, coalesce(batch.reading_id, held.reading_id) AS reading_id,
       coalesce(batch.metrics, held.metrics)[1] AS min_temp,
       coalesce(batch.metrics, held.metrics)[2] AS max_temp,
       coalesce(batch.metrics, held.metrics)[3] AS rainfall,
       CASE WHEN batch.metrics IS NULL THEN 'kept' WHEN held.metrics IS NULL THEN 'inserted'
            WHEN batch.metrics = held.metrics THEN 'confirmed' ELSE 'updated' END AS action
FROM (SELECT * FROM latest WHERE NOT in_batch) AS held
FULL JOIN (SELECT * FROM latest WHERE in_batch) AS batch USING (d, location)
