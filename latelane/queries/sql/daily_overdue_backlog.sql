WITH aged AS (
    SELECT *, unnest(range(least(days_for_shipping_real, last_day - order_day + 1)))::INTEGER AS age
    FROM (SELECT *, max(order_day) OVER () AS last_day FROM {{lines}})
    WHERE order_day IS NOT NULL AND days_for_shipping_real IS NOT NULL
)
SELECT order_region, shipping_mode, order_day + age AS backlog_day, count(*) AS open_shipments,
       count(*) FILTER (age >= days_for_shipment_scheduled) AS overdue_shipments,
       coalesce(sum(sales) FILTER (age >= days_for_shipment_scheduled), 0)::DECIMAL(38, 2) AS overdue_sales
FROM aged
GROUP BY ALL
