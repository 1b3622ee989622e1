SELECT date AS row_key, date, location, min_temp, max_temp, rainfall
FROM feed_records
QUALIFY row_number() OVER (PARTITION BY date ORDER BY msg_offset DESC, msg_partition DESC) = 1
