SELECT weather_condition, count(order_id) AS shipments_in_condition,
       (2000 * sum(late) + count(order_id)) // nullif(2 * count(order_id), 0) / 10 AS late_pct,
       {{mean_delay}} AS avg_delay_days
FROM {{lines_with_weather}}
GROUP BY ALL
ORDER BY late_pct DESC NULLS FIRST, weather_condition
