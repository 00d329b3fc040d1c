SELECT line_id, f.order_id, f.order_region, f.shipping_mode, sales, risk_score
FROM {{flag_high_risk_shipments}} f
JOIN upcoming_shipments USING (line_id)
WHERE is_high_risk
