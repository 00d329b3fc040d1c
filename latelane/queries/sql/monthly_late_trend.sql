SELECT order_month, count(*) AS total_shipments, {{late_pct}} AS late_pct
FROM {{lines}}
GROUP BY ALL
ORDER BY order_month NULLS LAST
