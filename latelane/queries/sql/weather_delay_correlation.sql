SELECT order_city, count(*) AS n,
       CASE WHEN min(delay) < max(delay) AND min(precipitation_mm) < max(precipitation_mm)
            THEN corr(delay, precipitation_mm) END AS precipitation_corr,
       CASE WHEN min(delay) < max(delay) AND min(temp_mean_c) < max(temp_mean_c)
            THEN corr(delay, temp_mean_c) END AS temp_corr,
       CASE WHEN min(precipitation_mm) < max(precipitation_mm)
            THEN regr_slope(delay, precipitation_mm) END AS days_per_mm
FROM {{lines_with_weather}}
WHERE delay IS NOT NULL AND precipitation_mm IS NOT NULL AND temp_mean_c IS NOT NULL
GROUP BY order_city
HAVING n > 30
