SELECT * FROM daily_series WHERE is_temperature(min_temp) AND is_temperature(max_temp) AND is_rainfall(rainfall)
