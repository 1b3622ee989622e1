SELECT msg_partition, msg_offset, row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS position,
       coalesce(msg_value, 'null') AS line
FROM weather_messages
WHERE topic = 'test2'
