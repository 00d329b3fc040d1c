WITH period AS (SELECT min(order_day) AS first_day, max(order_day) AS last_day FROM {{lines}}),
wanted AS (
    SELECT order_city,
           unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY) FROM period))::DATE AS date
    FROM (SELECT DISTINCT order_city FROM historical_weather WHERE order_city IS NOT NULL)
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY order_city ORDER BY date))::INTEGER AS run
    FROM wanted
    ANTI JOIN historical_weather USING (order_city, date)
)
SELECT order_city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS missing_days
FROM missing
GROUP BY order_city, run
