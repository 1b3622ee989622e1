WITH indexed AS (
    SELECT * FROM (SELECT *, year || '-01-01' AS new_year FROM parsed_documents)
    WHERE real_day(new_year) <= utc_day(indexed_at)
      AND is_temperature(avg_min_temp) AND is_temperature(avg_max_temp) AND is_rainfall(avg_rainfall)
), stored AS (
    SELECT *, real_day(date) AS day
    FROM whole_writes
    JOIN (
        SELECT put_id, row_key AS date, max(written_at) AS written_at
        FROM store_cells
        WHERE cell_family = 'info'
        GROUP BY ALL
    ) USING (put_id, date)
    WHERE day <= utc_day(written_at)
), archived AS (
    SELECT * FROM dated_readings WHERE day <= utc_day(received_at)
), places AS (
    SELECT location,
           if(folded = '', location, first(location) OVER (PARTITION BY folded ORDER BY uses DESC, location)) AS place
    FROM (
        SELECT location, lower(nfc_normalize(trim_blanks(location))) AS folded, count(*) AS uses
        FROM (SELECT location FROM indexed UNION ALL SELECT location FROM stored
              UNION ALL SELECT location FROM archived)
        GROUP BY ALL
    )
), days AS (
    SELECT 'archive' AS source, day, place, min_temp, max_temp, rainfall FROM archived JOIN places USING (location)
    QUALIFY row_number() OVER (PARTITION BY place, day ORDER BY received_at DESC, reading_id DESC) = 1
    UNION ALL
    SELECT 'store', day, place, min_temp, max_temp, rainfall FROM stored JOIN places USING (location)
    QUALIFY put_id = max(put_id) OVER (PARTITION BY place, day)
), candidates AS (
    SELECT year(day)::INT AS year, place AS location, source, count(*) AS days, count(*) >= 300 AS full_year,
           avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall
    FROM days
    WHERE is_temperature(min_temp) AND is_temperature(max_temp) AND is_rainfall(rainfall)
    GROUP BY ALL
    HAVING count(*) >= 30
    UNION ALL
    SELECT year::INT, place, 'index', NULL, true, avg_min_temp, avg_max_temp, avg_rainfall
    FROM indexed JOIN places USING (location)
    QUALIFY row_number() OVER (PARTITION BY year, place ORDER BY indexed_at DESC, doc_key DESC) = 1
)
SELECT DISTINCT ON (year, location) * FROM candidates
ORDER BY if(full_year, 300, days) DESC, list_position(['archive', 'store', 'index'], source)
