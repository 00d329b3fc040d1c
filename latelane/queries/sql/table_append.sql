SELECT *
FROM weather_log
WHERE (length(city) > 100 OR length(condition) > 50 OR length(description) > 150) IS NOT TRUE
