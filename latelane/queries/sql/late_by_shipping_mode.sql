SELECT shipping_mode, count(*) AS total_shipments, {{late_pct}} AS late_pct, {{mean_delay}} AS avg_delay_days
FROM {{lines}}
GROUP BY ALL
ORDER BY late_pct DESC, shipping_mode NULLS LAST
