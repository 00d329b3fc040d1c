WITH scores AS (
    SELECT order_region, shipping_mode, {{risk}} AS risk_score
    FROM {{lines}}
    WHERE order_day < DATE '2025-01-01'
    GROUP BY ALL
    HAVING count(*) > 30
)
SELECT line_id, order_id, order_region, shipping_mode, risk_score, risk_score >= 60 AS is_high_risk
FROM upcoming_shipments
LEFT JOIN scores USING (order_region, shipping_mode)
