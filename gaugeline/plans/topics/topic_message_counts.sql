SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
       count(*) AS messages, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages
FROM weather_messages
GROUP BY topic, msg_partition
