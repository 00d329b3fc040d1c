WITH cells AS (SELECT order_region, order_month, count(*) AS n FROM {{lines}} GROUP BY ALL)
SELECT p.order_region, p.order_month + INTERVAL 1 MONTH AS order_month, p.n AS prev_n, f.n AS next_n
FROM cells p
JOIN cells f ON f.order_region = p.order_region AND f.order_month = p.order_month + INTERVAL 2 MONTH
ANTI JOIN cells g ON g.order_region = p.order_region AND g.order_month = p.order_month + INTERVAL 1 MONTH
