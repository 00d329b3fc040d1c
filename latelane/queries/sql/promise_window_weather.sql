WITH city_days AS (
    SELECT order_city, date, bool_or(weather_condition IN ('Rain', 'Snow', 'Storm')) AS is_bad
    FROM {{weather_code_bucket}}
    GROUP BY ALL
),
windows AS (
    SELECT line, shipping_mode, late, count(*) FILTER (is_bad)::INTEGER AS bad_days
    FROM (SELECT *, row_number() OVER () AS line FROM {{lines}}) l
    JOIN city_days d ON d.order_city = l.order_city AND d.date - l.order_day BETWEEN 0 AND days_for_shipment_scheduled
    GROUP BY line, shipping_mode, late, days_for_shipment_scheduled
    HAVING count(*) - 1 = days_for_shipment_scheduled
)
SELECT shipping_mode, bad_days, count(*) AS total_shipments, {{late_pct}} AS late_pct FROM windows GROUP BY ALL
