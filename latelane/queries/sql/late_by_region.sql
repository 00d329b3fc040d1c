SELECT order_region, count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments,
       {{late_pct}} AS late_pct, {{mean_delay}} AS avg_delay_days
FROM {{lines}}
GROUP BY ALL
ORDER BY late_pct DESC, order_region NULLS LAST
