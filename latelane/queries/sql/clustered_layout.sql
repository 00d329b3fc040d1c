SELECT lookup, lookup_value, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT 'shipments_region', order_region, order_day FROM {{lines}}
    UNION ALL SELECT 'shipments_mode', shipping_mode, order_day FROM {{lines}}
    UNION ALL SELECT 'log_city', city, {{pull_day}} FROM weather_log
    UNION ALL SELECT 'history_city', order_city, date FROM historical_weather
) entries(lookup, lookup_value, day)
GROUP BY ALL
