SELECT order_month, count(*) AS total_shipments, count(DISTINCT order_region) AS regions,
       100 * avg(late) AS late_pct, 100 * avg(usual) AS expected_pct, avg(late) / nullif(avg(usual), 0) AS late_ratio
FROM (
    SELECT *, avg(late) OVER (PARTITION BY order_region, shipping_mode) AS usual
    FROM {{lines}}
    WHERE order_month IS NOT NULL
)
GROUP BY ALL
