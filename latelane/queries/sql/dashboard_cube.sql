SELECT grouping(order_month, order_region, shipping_mode, customer_segment)::INTEGER AS rolled_up,
       order_month, order_region, shipping_mode, customer_segment,
       count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments,
       {{late_pct}} AS late_pct, {{mean_delay}} AS avg_delay_days
FROM {{lines}}
GROUP BY CUBE (order_month, order_region, shipping_mode, customer_segment)
HAVING count(*) > 0
