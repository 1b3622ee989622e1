SELECT topic, if(bool_or(bad), 'failed', 'finished') AS outcome,
       max(msg_partition) FILTER (bad AND bad_so_far = 1) AS bad_partition,
       max(msg_offset) FILTER (bad AND bad_so_far = 1) AS bad_offset,
       count(*) FILTER (status = 'record' AND bad_so_far = 0) AS records,
       count(DISTINCT date) FILTER (status = 'record' AND bad_so_far = 0) AS stored_rows
FROM (
    SELECT *, status <> 'missing' AND NOT (status = 'record' AND date <> '') AS bad,
           sum(bad::INT) OVER (PARTITION BY topic ORDER BY msg_offset, msg_partition) AS bad_so_far
    FROM parsed_texts
    WHERE topic IS NOT NULL
)
GROUP BY topic
