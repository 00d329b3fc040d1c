SELECT * FROM weather_log
