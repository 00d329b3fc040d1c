SELECT order_id, order_date_dateorders, order_city, shipping_mode, late AS is_late,
       try_cast(delay AS INTEGER) AS delay_days, precipitation_mm, temp_mean_c, weather_code, weather_condition
FROM {{lines_with_weather}}
