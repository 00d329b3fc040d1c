SELECT * FROM {{weather_code_bucket}}
