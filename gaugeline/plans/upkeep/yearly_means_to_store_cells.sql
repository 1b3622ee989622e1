SELECT row_key, 'data' AS cell_family,
       unnest(['year', 'location', 'avg_min_temp', 'avg_max_temp', 'avg_rainfall']) AS qualifier,
       unnest([strlen(year), strlen(location), 8, 8, 8])::INT AS bytes,
       unnest([year, location]) AS as_text,
       unnest([NULL, NULL, avg_min_temp, avg_max_temp, avg_rainfall]) AS as_number
FROM keyed_line_means
