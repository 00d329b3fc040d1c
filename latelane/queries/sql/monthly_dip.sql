WITH months AS (SELECT * FROM {{monthly_late_trend}} WHERE order_month IS NOT NULL)
SELECT m.*, p.late_pct AS prev_pct, n.late_pct AS next_pct,
       coalesce(round(10 * (p.late_pct - m.late_pct)) >= 15 AND round(10 * (n.late_pct - m.late_pct)) >= 15, false)
           AS is_dip
FROM months m
LEFT JOIN months p ON p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months n ON n.order_month = m.order_month + INTERVAL 1 MONTH
