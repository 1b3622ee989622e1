SELECT date, location, min_temp, max_temp, rainfall, msg_partition, msg_offset,
       count(*) OVER (PARTITION BY date, location) AS writes
FROM feed_records
QUALIFY row_number() OVER (PARTITION BY date, location ORDER BY msg_offset DESC, msg_partition DESC) = 1
