SELECT order_region, shipping_mode, count(*) AS total_shipments,
       {{late_pct}} AS late_pct, {{mean_delay}} AS avg_delay_days, {{risk}} AS risk_score
FROM {{lines}}
GROUP BY ALL
HAVING total_shipments > 30
ORDER BY risk_score DESC NULLS FIRST, order_region NULLS LAST, shipping_mode NULLS LAST
