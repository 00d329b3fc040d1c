WITH lines AS (SELECT * FROM {{lines}} WHERE order_city IS NOT NULL AND order_day IS NOT NULL)
SELECT d.order_city, d.order_day, count(*) FILTER (l.order_day = d.order_day) AS day_shipments,
       count(*) AS shipments_28d, sum(late)::BIGINT AS late_28d, {{late_pct}} AS late_pct_28d
FROM (SELECT DISTINCT order_city, order_day FROM lines) d
JOIN lines l ON l.order_city = d.order_city AND l.order_day BETWEEN d.order_day - 27 AND d.order_day
GROUP BY d.order_city, d.order_day
