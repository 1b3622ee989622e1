SELECT location, first(location) OVER (PARTITION BY folded ORDER BY readings DESC, location) AS standard_location,
       readings
FROM (
    SELECT location, lower(nfc_normalize(trim_blanks(location))) AS folded, count(DISTINCT reading_id) AS readings
    FROM weather_readings
    GROUP BY ALL
)
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
