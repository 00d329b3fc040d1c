SELECT order_id, days_for_shipping_real, days_for_shipment_scheduled, try_cast(delay AS INTEGER) AS delay_days
FROM {{lines}}
