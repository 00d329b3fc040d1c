SELECT line_id, order_city, pulled_at_utc, condition, temp_c
FROM upcoming_shipments
LEFT JOIN weather_log
    ON city = order_city AND epoch_us(order_date_dateorders) - epoch_us(pulled_at_utc) BETWEEN 0 AND 48 * 3600000000
QUALIFY row_number() OVER (PARTITION BY line_id
                           ORDER BY pulled_at_utc DESC, temp_c DESC NULLS LAST, condition DESC NULLS LAST) = 1
