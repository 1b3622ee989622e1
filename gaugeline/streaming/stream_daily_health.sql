SELECT topic, utc_day(msg_time) AS day, count(*) AS messages,
       count(*) FILTER (status = 'record') AS records, count(*) FILTER (status = 'missing') AS missing,
       count(*) FILTER (status NOT IN ('record', 'missing')) AS malformed,
       count(DISTINCT msg_partition) AS partitions
FROM parsed_texts
WHERE topic IS NOT NULL
GROUP BY ALL
