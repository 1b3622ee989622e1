SELECT location, day, min_temp, max_temp, rainfall, msg_time
FROM feed_records
WHERE day <= utc_day(msg_time)
QUALIFY row_number() OVER (PARTITION BY location ORDER BY day DESC, msg_offset DESC, msg_partition DESC) = 1
