WITH sides AS (
    SELECT date, location, count(file_id) AS file_records, count(topic) AS topic_records,
           list_sort(list(DISTINCT [min_temp, max_temp, rainfall]) FILTER (topic IS NULL)) AS file_values,
           list_sort(list(DISTINCT [min_temp, max_temp, rainfall]) FILTER (topic IS NOT NULL)) AS topic_values
    FROM parsed_texts
    WHERE (topic IS NULL OR topic = 'test2') AND status = 'record' AND date <> ''
    GROUP BY ALL
)
SELECT date, location,
       CASE WHEN topic_records = 0 THEN 'files_only' WHEN file_records = 0 THEN 'topic_only'
            ELSE 'different' END AS status,
       file_records, topic_records
FROM sides
WHERE file_values IS DISTINCT FROM topic_values
