SELECT *, {{condition}} AS weather_condition FROM historical_weather
