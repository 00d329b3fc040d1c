SELECT city, {{pull_day}} AS pull_day, count(*) AS readings, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS mean_temp_c, max(wind_speed_ms) AS max_wind_ms
FROM (SELECT DISTINCT * FROM {{keyed_readings}})
GROUP BY ALL
