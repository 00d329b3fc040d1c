SELECT r.*, row_number() OVER (ORDER BY r.risk_score DESC NULLS LAST, r.order_region NULLS LAST,
                                        r.shipping_mode NULLS LAST)::INTEGER AS risk_rank
FROM {{risk_score}} r
JOIN {{sla_diagnosis}} d ON d.shipping_mode IS NOT DISTINCT FROM r.shipping_mode
WHERE NOT d.is_structural
