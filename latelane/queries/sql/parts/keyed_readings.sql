SELECT * FROM weather_log WHERE city IS NOT NULL AND pulled_at_utc IS NOT NULL
