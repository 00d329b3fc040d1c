SELECT line_id, order_id, order_city, order_date_dateorders::DATE AS order_day, shipping_mode
FROM upcoming_shipments
SEMI JOIN weather_log
    ON city = order_city AND {{pull_day}} = order_date_dateorders::DATE AND condition IN ('Snow', 'Thunderstorm')
