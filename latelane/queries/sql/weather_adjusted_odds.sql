WITH cells AS (
    SELECT order_city, shipping_mode, weather_condition, sum(late) AS late, sum(1 - late) AS punctual, count(*) AS n
    FROM {{lines_with_weather}}
    GROUP BY ALL
)
SELECT w.weather_condition, count(c.n) AS strata,
       sum(w.late * c.punctual / (w.n + c.n)) / nullif(sum(w.punctual * c.late / (w.n + c.n)), 0) AS odds_ratio
FROM cells w
LEFT JOIN cells c ON c.order_city = w.order_city AND c.shipping_mode = w.shipping_mode AND c.weather_condition = 'Clear'
WHERE w.weather_condition <> 'Clear'
GROUP BY ALL
