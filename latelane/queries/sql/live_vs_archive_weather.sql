SELECT condition AS live_condition, weather_condition, count(*) AS pair_count,
       avg(abs(temp_c - temp_mean_c)) AS mean_abs_temp_gap
FROM (SELECT DISTINCT * FROM weather_log)
JOIN (SELECT DISTINCT * FROM {{weather_code_bucket}}) ON order_city = city AND date = {{pull_day}}
GROUP BY ALL
