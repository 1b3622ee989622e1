SELECT reading_id, d, location,
       if(low > high, high, low) AS min_temp, if(low > high, low, high) AS max_temp, rain AS rainfall,
       min_temp AS sent_min_temp, max_temp AS sent_max_temp, rainfall AS sent_rainfall,
       nullif(concat_ws(',', if(fahrenheit, 'fahrenheit', NULL), if(drift, 'gauge_drift', NULL),
                        if(list_count([low, high, rain]) < list_count([min_temp, max_temp, rainfall]), 'blanked', NULL),
                        if(low > high, 'swapped', NULL)), '') AS repairs,
       received_at
FROM (
    SELECT *, if(is_temperature(min_temp) AND is_temperature(max_temp), (min_temp + max_temp) / 2, NULL) AS mean,
           (min_temp > 60 AND min_temp <= 140) OR (max_temp > 60 AND max_temp <= 140)
               OR (mean - usual > 18.01 AND abs((mean - 32) / 1.8 - usual) < 18.01) AS fahrenheit,
           rainfall >= -0.5 AND rainfall < 0 AS drift,
           if(fahrenheit, (min_temp - 32) / 1.8, min_temp) AS celsius_low,
           if(fahrenheit, (max_temp - 32) / 1.8, max_temp) AS celsius_high,
           if(is_temperature(celsius_low), celsius_low, NULL) AS low,
           if(is_temperature(celsius_high), celsius_high, NULL) AS high,
           if(drift, 0, if(is_rainfall(rainfall), rainfall, NULL)) AS rain
    FROM (SELECT *, month(real_day(d)) AS month FROM weather_readings)
    LEFT JOIN (
        SELECT location, month(day) AS month, median((min_temp + max_temp) / 2) AS usual
        FROM daily_series
        WHERE is_temperature(min_temp) AND is_temperature(max_temp)
        GROUP BY ALL
        HAVING count(*) >= 5
    ) USING (location, month)
)
