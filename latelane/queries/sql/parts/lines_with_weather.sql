-- Each order line with each weather row of its city and order day.
SELECT l.*, w.* EXCLUDE (order_city)
FROM {{lines}} l
JOIN {{weather_code_bucket}} w ON w.order_city = l.order_city AND w.date = l.order_day
