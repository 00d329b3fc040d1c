SELECT CASE WHEN order_item_quantity < 1 THEN 'below 1'
            WHEN order_item_quantity = 1 THEN '1'
            WHEN order_item_quantity <= 3 THEN '2-3'
            WHEN order_item_quantity <= 5 THEN '4-5'
            WHEN order_item_quantity > 5 THEN '6+'
            ELSE 'unknown' END AS size_band,
       count(*) AS total_shipments, {{late_pct}} AS late_pct, {{mean_delay}} AS avg_delay_days
FROM {{lines}}
GROUP BY ALL
