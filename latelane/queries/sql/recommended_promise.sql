WITH counted AS (
    SELECT *, count(days_for_shipment_scheduled)
                  OVER (PARTITION BY order_region, shipping_mode, days_for_shipment_scheduled) AS promise_lines
    FROM shipments
    WHERE days_for_shipping_real IS NOT NULL
),
lanes AS (
    SELECT order_region, shipping_mode, count(*) AS n,
           first(days_for_shipment_scheduled ORDER BY promise_lines DESC, days_for_shipment_scheduled) AS current_days,
           list_sort(list(days_for_shipping_real)) AS taken
    FROM counted
    GROUP BY ALL
)
SELECT * EXCLUDE (taken), taken[(50 * n + 99) // 100] AS days_p50, taken[(90 * n + 99) // 100] AS days_p90,
       taken[(99 * n + 99) // 100] AS days_p99
FROM lanes
WHERE n > 30
