WITH weeks AS (
    SELECT order_region, shipping_mode, date_trunc('week', order_day)::DATE AS order_week,
           count(DISTINCT order_id) AS n, count(DISTINCT order_id) FILTER (late = 1) AS x
    FROM {{lines}}
    WHERE delay IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT w.*, sum(p.n) AS n0, sum(p.x) AS x0
    FROM weeks w
    JOIN weeks p ON p.order_region IS NOT DISTINCT FROM w.order_region
                AND p.shipping_mode IS NOT DISTINCT FROM w.shipping_mode
                AND w.order_week - p.order_week BETWEEN 7 AND 84
    GROUP BY ALL
)
SELECT order_region, shipping_mode, order_week, n AS orders,
       (2000 * x + n) // (2 * n) / 10 AS late_pct, (2000 * x0 + n0) // (2 * n0) / 10 AS usual_pct,
       (x / n - x0 / n0) / nullif(sqrt((x + x0) / (n + n0) * (1 - (x + x0) / (n + n0)) * (1 / n + 1 / n0)), 0) AS z
FROM compared
WHERE n > 30 AND n0 > 30 AND z >= 3
