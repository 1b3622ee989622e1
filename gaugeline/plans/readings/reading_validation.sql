SELECT DISTINCT * FROM (
    SELECT reading_id, unnest([
        if(real_day(d) IS NULL, 'bad_day', NULL),
        if(real_day(d) > utc_day(received_at), 'future_day', NULL),
        if(location IS NULL OR location NOT IN (SELECT location FROM stations), 'unknown_location', NULL),
        if(min_temp + max_temp + rainfall IS NULL, 'missing_metric', NULL),
        if(NOT is_temperature(min_temp) OR NOT is_temperature(max_temp) OR NOT is_rainfall(rainfall),
           'out_of_range', NULL),
        if(is_temperature(min_temp) AND is_temperature(max_temp) AND min_temp > max_temp, 'min_above_max', NULL)
    ]) AS rule
    FROM weather_readings
)
WHERE rule IS NOT NULL
