SELECT order_region, shipping_mode, count(*) AS total_shipments, sum(late)::BIGINT AS late_shipments,
       {{risk}} AS risk_score
FROM {{lines}}
GROUP BY ALL
HAVING total_shipments > 30
