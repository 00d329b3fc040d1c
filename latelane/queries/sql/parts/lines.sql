-- Order lines with their lateness, order day and order month.
SELECT *, CASE WHEN delay > 0 THEN 1 ELSE 0 END AS late
FROM (
    SELECT *,
           CASE WHEN days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL
                THEN greatest(days_for_shipping_real::BIGINT - days_for_shipment_scheduled, 0) END AS delay,
           order_date_dateorders::DATE AS order_day,
           date_trunc('month', order_date_dateorders)::TIMESTAMP AS order_month
    FROM shipments
)
