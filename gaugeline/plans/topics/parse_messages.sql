SELECT topic, msg_partition, msg_offset, status, date, location, min_temp, max_temp, rainfall
FROM parsed_texts WHERE topic IS NOT NULL AND status = 'record'
UNION ALL BY NAME
SELECT topic, msg_partition, msg_offset, status FROM parsed_texts WHERE topic IS NOT NULL AND status <> 'record'
