SELECT year(day)::INT AS year, location, count(*) AS days,
       max(max_temp) AS highest_temp, first(day ORDER BY max_temp DESC, day) AS hottest_day,
       min(min_temp) AS lowest_temp, first(day ORDER BY min_temp, day) AS coldest_day,
       max(rainfall) AS highest_rainfall, first(day ORDER BY rainfall DESC, day) AS wettest_day,
       count(*) FILTER (min_temp < 0) AS frost_days, count(*) FILTER (rainfall >= 1) AS rain_days
FROM plausible_days
GROUP BY ALL
