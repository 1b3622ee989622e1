SELECT date, count(*) AS records, count(DISTINCT location) AS locations, surviving_location,
       count(*) FILTER (location <> surviving_location) AS lost_records,
       count(*) FILTER (location = surviving_location) - 1 AS superseded_records
FROM (
    SELECT date, location,
           first(location) OVER (PARTITION BY date ORDER BY msg_offset DESC, msg_partition DESC) AS surviving_location
    FROM feed_records
)
GROUP BY date, surviving_location
