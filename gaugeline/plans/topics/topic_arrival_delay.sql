SELECT topic, month, len(delays) AS records, len([x FOR x IN delays IF x > 1]) AS late_records,
       delays[(records + 1) // 2] AS p50_days, delays[(99 * records + 99) // 100] AS p99_days,
       delays[-1] AS max_days
FROM (
    SELECT topic, date_trunc('month', utc_day(msg_time))::DATE AS month,
           list_sort(list((utc_day(msg_time) - day)::INT)) AS delays
    FROM parsed_texts
    WHERE topic IS NOT NULL AND status = 'record' AND day IS NOT NULL
    GROUP BY ALL
)
