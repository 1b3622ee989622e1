SELECT row_key, year, location, avg_min_temp, avg_max_temp, avg_rainfall FROM keyed_line_means
