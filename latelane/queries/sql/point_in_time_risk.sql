WITH lines AS {{lines}},
order_days AS (
    SELECT DISTINCT order_region, shipping_mode, order_day
    FROM lines
    WHERE order_region IS NOT NULL AND shipping_mode IS NOT NULL AND order_day IS NOT NULL
)
SELECT d.order_region, d.shipping_mode, d.order_day, count(late) AS history_rows,
       CASE WHEN count(late) > 30 THEN {{risk}} END AS risk_score
FROM order_days d
LEFT JOIN lines h ON h.order_region = d.order_region AND h.shipping_mode = d.shipping_mode
                 AND h.order_date_dateorders < d.order_day AND h.shipping_date_dateorders < d.order_day
GROUP BY ALL
